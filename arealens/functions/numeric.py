"""Column expressions for cleaning text and for the derived metrics.

Derived metrics are rounded to one decimal from the exact value of the
expression, with halves away from zero. Doubles are first turned into
decimals through their shortest text form (40.4 becomes exactly 40.4), the
arithmetic is done in decimals, and only the rounded result becomes a double.
Plain double arithmetic would round 20.25 the wrong way often enough to
matter. Every expression here runs JVM-side; none calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c) -> Column:
    """A double or integer column as an exact decimal (shortest text form); NULL from 1e14 on."""
    return col(c).try_cast("decimal(32,18)")


def or_plain(rounded: Column, plain: Column) -> Column:
    """``rounded``, or the plain double result where a value is too large to hold tenths."""
    return F.coalesce(rounded, plain)


def round1(dec: Column) -> Column:
    """Round a decimal to one place, halves away from zero, as a double."""
    return F.round(dec, 1).cast("double")


def ratio_round1(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to one decimal; NULL for a zero divisor.

    Both sides are whole-number decimals, so the division keeps 15 places and
    the final rounding cannot be disturbed by an earlier one.
    """
    return round1(F.try_divide(numerator.cast("decimal(18,0)"), denominator.cast("decimal(18,0)")))


def rent_burden(rent="median_gross_rent", income="median_income") -> Column:
    """Monthly rent as a percent of monthly income: rent / (income / 12) * 100.

    Exactly rent * 1200 / income. NULL when either input is NULL or the
    income is zero.
    """
    return ratio_round1(col(rent) * F.lit(1200), col(income))


def mean_exact1(*cols) -> Column:
    """Unweighted mean of the columns as a decimal rounded to one place; NULL if any is NULL."""
    total = exact(cols[0])
    for c in cols[1:]:
        total = total + exact(c)
    weight = Decimal(1) / Decimal(len(cols))
    if weight * len(cols) != 1:
        raise ValueError("a mean needs a count whose reciprocal is a finite decimal")
    return F.round(total * F.lit(weight), 1)


def mean_round1(*cols) -> Column:
    """Unweighted mean of the columns, NULL if any is NULL, rounded to one decimal."""
    plain = sum((col(c).cast("double") for c in cols[1:]), col(cols[0]).cast("double")) / F.lit(float(len(cols)))
    return or_plain(mean_exact1(*cols).cast("double"), plain)


HARDSHIP_FOUR = ("poverty_rate", "unemployment_rate", "uninsured_rate", "no_vehicle_pct")
HARDSHIP_FIVE = ("poverty_rate", "unemployment_rate", "uninsured_rate", "snap_rate", "no_vehicle_pct")


def hardship_four(prefix: str = "") -> Column:
    """Four-term hardship: mean of poverty, unemployment, uninsured and no-vehicle."""
    return mean_round1(*[prefix + c for c in HARDSHIP_FOUR])


def hardship_four_exact(prefix: str = "") -> Column:
    """Four-term hardship as a one-place decimal, for exact sums of rounded rows."""
    return mean_exact1(*[prefix + c for c in HARDSHIP_FOUR])


def hardship_four_sum() -> Column:
    """Sum of the rows' four-term hardship: exact, plus the plain results of rows too large to hold tenths."""
    total = F.sum(hardship_four_exact()).cast("double")
    large = F.sum(F.when(hardship_four_exact().isNull(), hardship_four()))
    return F.coalesce(total + large, total, large)


def rent_burden_exact(rent="median_gross_rent", income="median_income") -> Column:
    """Rent burden as a one-place decimal, for exact sums of rounded rows."""
    ratio = F.try_divide((col(rent) * F.lit(1200)).cast("decimal(18,0)"), col(income).cast("decimal(18,0)"))
    return F.round(ratio, 1)


def hardship_five(prefix: str = "") -> Column:
    """Five-term hardship: the four terms plus the food-aid rate, divided by five."""
    return mean_round1(*[prefix + c for c in HARDSHIP_FIVE])


def diff_round1(end, start) -> Column:
    """``end - start`` rounded to one decimal from the exact difference."""
    return or_plain(round1(exact(end) - exact(start)), col(end).cast("double") - col(start).cast("double"))


def pct_change_round1(end, start) -> Column:
    """``(end - start) / start * 100`` rounded to one decimal; NULL when start is 0."""
    first, last = (col(c).try_cast("decimal(24,12)") for c in (start, end))
    change = (last - first) * F.lit(100).cast("decimal(3,0)")
    plain = F.try_divide((col(end).cast("double") - col(start).cast("double")) * 100, col(start).cast("double"))
    return or_plain(round1(F.try_divide(change, first)), plain)


def sum_round1(*cols) -> Column:
    """Sum of the columns rounded to one decimal, NULL if any is NULL."""
    total = exact(cols[0])
    for c in cols[1:]:
        total = total + exact(c)
    return or_plain(round1(total), sum((col(c).cast("double") for c in cols[1:]), col(cols[0]).cast("double")))


# White space in the Unicode sense: Java's whitespace plus the no-break spaces and NEL.
WHITE_SPACE = r"[\p{javaWhitespace}\x85\xa0\u2007\u202f]"

# A plain number with any surrounding white space; group 1 is the number itself.
NUMBER_IN_SPACE = (
    f"^{WHITE_SPACE}*([+-]?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?){WHITE_SPACE}*$"
)
# Text that is empty once surrounding white space is removed.
BLANK = f"^{WHITE_SPACE}*$"
# The largest finite double; larger magnitudes parse as infinity.
LARGEST = 1.7976931348623157e308


def bind(value: Column, use) -> Column:
    """``use(v)`` with ``value`` evaluated once.

    Spark does not share a sub-expression between the branches of a CASE,
    so a value tested and then returned would be computed two or three
    times; passing it through a one-element array computes it once.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def parsed_number(text) -> Column:
    """The plain number inside the text as a double (one regex pass), else NULL."""
    return F.regexp_extract(col(text), NUMBER_IN_SPACE, 1).try_cast("double")


def clean_number(text) -> Column:
    """Staged text to a non-negative finite double, else NULL.

    Trims white space; accepts only a plain decimal number. Empty text, NULL,
    '(X)', 'N', '1,204', '5d', 'NaN', 'inf', every negative value (sentinels
    such as -666666666 included) and values too large for a double give NULL.
    Zero stays zero.
    """
    return bind(parsed_number(text), lambda v: F.when(v.between(0.0, LARGEST), v))


def text_status(text) -> Column:
    """Why a staged text value is or is not kept: kept, empty, negative or unparseable."""
    def status(v: Column) -> Column:
        return (
            F.when(col(text).isNull() | col(text).rlike(BLANK), F.lit("empty"))
            .when(~F.coalesce(v.between(-LARGEST, LARGEST), F.lit(False)), F.lit("unparseable"))
            .when(v < 0, F.lit("negative"))
            .otherwise(F.lit("kept"))
        )
    return bind(parsed_number(text), status)


def clean_year(text) -> Column:
    """Year text to an integer, NULL unless it is a plain integer after trimming."""
    return F.regexp_extract(col(text), f"^{WHITE_SPACE}*([+-]?[0-9]+){WHITE_SPACE}*$", 1).try_cast("int")


def truncate_whole(value) -> Column:
    """A cleaned double truncated toward zero to a whole number (750.9 gives 750)."""
    return col(value).cast("bigint")
