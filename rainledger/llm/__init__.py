"""Steps that prepare a text corpus for training language models.

The package is self-contained apart from the shared storage helpers, and nothing else in the
library imports it. ``queries`` applies each step to a directory of tables.

All steps handle edge cases consistently. Null text is treated as empty. Ids may be null or
duplicated, so rows are identified by their id plus a hash of their text. A step reads only the
columns it names; steps that return their input rows pass all other columns through unchanged,
regardless of name. Empty input produces an empty result with the usual schema.
"""
