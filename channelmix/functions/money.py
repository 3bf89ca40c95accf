"""Money text to numbers.

Exports write amounts such as ``$1,234.50`` or ``£34.99``. The rule is:
delete every ``$``, ``£`` and ``,`` and read the rest as a plain decimal
number. A decimal comma is therefore deleted too (``12,50`` reads as 1250),
which is how the exports have always been read. Anything else (another
currency sign, blank text) gives null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from money text before it is read as a number.
MONEY_SYMBOLS = "[$£,]"
MONEY_CHARACTERS = "$£,"

# A plain decimal number with optional sign, fraction and exponent, allowing
# surrounding spaces. Spark's own cast would also accept forms such as
# "1.5d" or "Infinity", which are not money.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def money(text: Column | str) -> Column:
    """Read money text as a double; null when it is not a plain amount."""
    col = F.col(text) if isinstance(text, str) else text
    stripped = F.translate(col, MONEY_CHARACTERS, "")
    return F.when(stripped.rlike(PLAIN_NUMBER), F.trim(stripped).cast("double"))
