"""The star schema and the business rules that transform staged data into facts and dimensions."""
