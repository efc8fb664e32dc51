-- The first property of each of those loans, in the columns of the property sheet.
SELECT accession, asset_pos,
       loan['assetNumber'].text AS assetNumber,
       site['propertyName'].text AS propertyName,
       site['propertyAddress'].text AS propertyAddress,
       site['propertyCity'].text AS propertyCity,
       site['propertyState'].text AS propertyState,
       site['propertyZip'].text AS propertyZip,
       site['propertyTypeCode'].text AS propertyTypeCode,
       site['squareFeetNumber'].whole AS squareFeetNumber,
       site['unitsNumber'].whole AS unitsNumber,
       site['yearBuiltNumber'].whole AS yearBuiltNumber,
       site['valuationAmount'].amount AS valuationAmount,
       site['occupancyPercentage'].amount AS occupancyPercentage,
       site['financialsEndDate'].day AS financialsEndDate,
       site['revenueAmount'].amount AS revenueAmount,
       site['operatingExpensesAmount'].amount AS operatingExpensesAmount,
       site['netOperatingIncomeAmount'].amount AS netOperatingIncomeAmount,
       site['largestTenant'].text AS largestTenant
FROM sound_loans
