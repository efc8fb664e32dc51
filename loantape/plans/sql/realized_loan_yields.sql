-- Each loan's yearly growth factor, found by bisecting its logarithm.
WITH flows AS (
    SELECT loan_id, first(ending_balance) OVER life AS outlay,
           datediff('month', first(report_month) OVER life, report_month) / 12 AS years,
           greatest(0, if(is_delinquent, 0, coalesce(scheduled_payment, 0)) + if(
               lead(report_month) OVER life IS NULL,
               lag(ending_balance) OVER life - coalesce(realized_loss, 0),
               coalesce(prepaid_principal, 0))) AS inflow
    FROM loan_months
    WHERE ending_balance IS NOT NULL
    WINDOW life AS (PARTITION BY loan_id ORDER BY report_month)
), loans AS (
    SELECT loan_id, outlay, sum(inflow) AS total_inflow,
           list({'years': years, 'inflow': inflow}) FILTER (inflow > 0) AS paid
    FROM flows
    WHERE outlay > 0 AND years > 0
    GROUP BY loan_id, outlay
)
SELECT loan_id, outlay, total_inflow,
       if(total_inflow > 0, exp(list_reduce(
           list_transform(range(70), lambda halvings: 512 / pow(2, halvings)),
           lambda rate, step: rate + if(
               list_sum(list_transform(paid, lambda f: f.inflow * exp(-rate * f.years))) > outlay,
               step, -step),
           0::DOUBLE)), NULL) AS yearly_factor
FROM loans
