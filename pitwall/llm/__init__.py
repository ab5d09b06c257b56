"""Operators that prepare training text: filtering, near-duplicate removal, decontamination,
mixing, sharding, chat formatting, scoring and token output.

Every operator takes a DataFrame, reads only the columns it names and returns a table keyed by
the document id, so further input columns never clash with its own.  A NULL text counts as an
empty one, repeated rows give repeated results, and an empty table gives an empty result; what
an operator does beyond that is in its docstring.
"""

from pitwall.functions.shipping import ship_by_value

ship_by_value(__name__)
