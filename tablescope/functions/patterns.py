"""Regular expressions that decide which text cells are integers, numbers and
booleans. They are Java patterns, evaluated by Spark's ``rlike``."""

# Optional sign and digits, with whitespace around.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"

# Digits with an optional point and exponent and whitespace around, or a signed
# inf / infinity, in any case.
NUMBER_PATTERN = r"(?i)^(\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?\s*|[+-]?inf(inity)?)\z"

# true or false in any case, nothing around.
BOOLEAN_PATTERN = r"(?i)^(true|false)\z"

# Largest value of an unsigned 64-bit integer.
UINT64_MAX = 18446744073709551615
