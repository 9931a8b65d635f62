"""Column expressions: parsing, category rules, calendar and RFM scoring."""
