-- Where the roll rates lead in twelve moves, and in the limit by repeated doubling.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT [property_type] AS kind, from_state, to_state, move_share AS chance
    FROM delinquency_transitions
), chain AS MATERIALIZED (
    FROM moves
    UNION ALL
    SELECT kind, to_state, to_state, 1
    FROM (SELECT kind, to_state FROM moves EXCEPT SELECT kind, from_state FROM moves)
), stepped AS (
    SELECT 1 AS months, * FROM chain
    UNION ALL
    SELECT months + 1, a.kind, a.from_state, b.to_state, sum(a.chance * b.chance)
    FROM stepped a JOIN chain b ON b.kind = a.kind AND b.from_state = a.to_state
    WHERE months < 12
    GROUP BY ALL
), doubled AS (
    SELECT 0 AS doublings, * FROM chain
    UNION ALL
    SELECT a.doublings + 1, a.kind, a.from_state, b.to_state, sum(a.chance * b.chance)
    FROM doubled a JOIN doubled b ON b.kind = a.kind AND b.from_state = a.to_state
    WHERE a.doublings < 40
    GROUP BY ALL
)
SELECT kind[1] AS property_type, from_state,
       sum(if(months = 12 AND to_state = 'loss', chance, 0)) AS loss_in_year,
       sum(if(doublings = 40 AND to_state = 'loss', chance, 0)) AS loss_ever,
       sum(if(doublings = 40 AND to_state = 'paid', chance, 0)) AS paid_ever
FROM (FROM stepped UNION ALL BY NAME FROM doubled) SEMI JOIN moves USING (kind, from_state)
GROUP BY kind, from_state
