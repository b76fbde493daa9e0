"""Parse numbers from URL parameters and form fields using the shop's rules.

A string is *numeric* if it is an ASCII decimal number with magnitude below 10^18 and an optional
sign, exponent and surrounding whitespace: '2', '2.', '.5', ' +7' and '20E-1', but not '2x' or
'NaN'. The decimal point is shifted with string operations, because a cast to double or decimal
would round '0.99999999999999999999999' up to a quantity of one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DIGITS = 18

_DIGITS_PATTERN = rf"^\d{{1,{MAX_DIGITS}}}\z"
_CANONICAL_INT_PATTERN = rf"^(?:0|-?[1-9]\d{{0,{MAX_DIGITS - 1}}})\z"
# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMERIC_PATTERN = r"^\s*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"


def truncated_number(text: Column) -> Column:
    """Parse a numeric string, truncating toward zero ('2.7' becomes 2); null if not numeric."""
    return _parse_integer_part(text, allow_fraction=True)


def whole_number(text: Column) -> Column:
    """Parse a numeric string with an exact integer value (' 07', '7.0', '70E-1'); else null."""
    return _parse_integer_part(text, allow_fraction=False)


def canonical_integer(text: Column) -> Column:
    """Parse an integer in canonical form ('7' or '-7', but not '07' or '7.0'); else null."""
    return F.when(text.rlike(_CANONICAL_INT_PATTERN), text.try_cast("bigint"))


def _parse_integer_part(text: Column, allow_fraction: bool) -> Column:
    def to_integer_string(groups: Column) -> Column:
        sign, int_digits, frac_digits, exponent = (groups[n] for n in range(4))
        digits = F.regexp_replace(F.concat(int_digits, frac_digits), "^0+", "")
        # A double is precise enough to compare an exponent of any length with MAX_DIGITS.
        shift = F.when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
        int_length = F.when(digits == "", 0.0).otherwise(
            F.length(digits) - F.length(frac_digits) + shift
        )
        point_pos = F.greatest(int_length, F.lit(0.0)).try_cast("tinyint")
        is_valid = point_pos <= MAX_DIGITS
        if not allow_fraction:
            is_valid &= ~F.substr(digits, point_pos + 1).rlike("[1-9]")
        return F.when(
            is_valid, F.concat(sign, F.lit("0"), F.rpad(digits, point_pos, "0"))
        )

    # A single-element ``transform`` evaluates each regex group once. Inlining would re-evaluate
    # the regex at every reference and make the generated code too large for the JVM to compile.
    groups = F.array(
        *(F.regexp_extract(text, _NUMERIC_PATTERN, group) for group in (1, 2, 3, 4))
    )
    normalized = F.transform(F.array(groups), to_integer_string)[0]
    return (
        F.when(text.rlike(_DIGITS_PATTERN), text)
        .when(text.rlike(_NUMERIC_PATTERN), normalized)
        .try_cast("bigint")
    )
