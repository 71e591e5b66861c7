"""Stock: on-hand quantities, valuation, movements and lot traceability."""
