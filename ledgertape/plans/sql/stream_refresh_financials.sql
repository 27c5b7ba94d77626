${backfill_financials}
