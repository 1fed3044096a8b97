SELECT * FROM gold_agency_spend
