-- The kept loans of all sound submissions, in the columns of the loan sheet.
SELECT accession, asset_pos,
       loan['assetNumber'].text AS assetNumber,
       loan['reportingPeriodBeginningDate'].day AS reportingPeriodBeginningDate,
       loan['reportingPeriodEndDate'].day AS reportingPeriodEndDate,
       loan['originationDate'].day AS originationDate,
       loan['maturityDate'].day AS maturityDate,
       loan['originalLoanAmount'].amount AS originalLoanAmount,
       loan['originalInterestRatePercentage'].amount AS originalInterestRatePercentage,
       loan['interestRateSecuritizationPercentage'].amount AS interestRateSecuritizationPercentage,
       loan['NumberProperties'].whole AS NumberProperties,
       loan['NumberPropertiesSecuritization'].whole AS NumberPropertiesSecuritization,
       loan['interestOnlyIndicator'].flag AS interestOnlyIndicator,
       loan['modifiedIndicator'].flag AS modifiedIndicator,
       loan['scheduledPaymentAmount'].amount AS scheduledPaymentAmount,
       loan['unscheduledPrincipalAmount'].amount AS unscheduledPrincipalAmount,
       loan['endingBalanceAmount'].amount AS endingBalanceAmount,
       loan['realizedLossAmount'].amount AS realizedLossAmount,
       loan['deferredInterestAmount'].amount AS deferredInterestAmount,
       loan['paymentStatusCode'].text AS paymentStatusCode,
       loan['servicerName'].text AS servicerName,
       loan['repurchaseReplacementReasonCode'].codes AS repurchaseReplacementReasonCode,
       loan['liquidationPrepaymentCode'].codes AS liquidationPrepaymentCode,
       loan['workoutStrategyCode'].codes AS workoutStrategyCode,
       loan['modificationCode'].codes AS modificationCode
FROM sound_loans
