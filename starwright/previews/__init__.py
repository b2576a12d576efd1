"""Preview individual transformations on the staged data without loading the warehouse.

Use these to inspect a step in isolation when debugging a value or before changing a rule. They call
the same code as the load.
"""
