"""Text corpus preparation for language model training: filtering, near-duplicate joins, mixing, sharding and packing.

The operators take and return DataFrames. Unless documented otherwise, they preserve the input columns, and any
added column overwrites an input column of the same name.
"""

from cartloom.operators.arrow import register_module_by_value

register_module_by_value(__name__)
