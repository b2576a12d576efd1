"""Generic DataFrame operators, parameterized by column name and free of sales or stock logic."""
