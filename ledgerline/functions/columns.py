"""Column-level functions: stamps, money, dates, text and URL templates.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# 1900-01-01 00:00:00 UTC, the "never updated" stamp, as epoch seconds.
NEVER_UPDATED_EPOCH = -2208988800

# Characters a cleaned log message may keep: ASCII letters, digits, space,
# newline and the full stop.
LOG_MESSAGE_KEEP = "a-zA-Z0-9 \n."

# Spellings of a config flag, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

MONEY = "decimal(18,6)"
MONEY_SUM = "decimal(28,6)"
AVERAGE_QUANTITY = "decimal(15,6)"


def as_column(value, type_name: str) -> Column:
    """A Column as is, or a Python value (None included) as a typed literal."""
    return value if isinstance(value, Column) else F.lit(value).cast(type_name)


def never_updated() -> Column:
    """The sentinel timestamp for rows that were written only once."""
    return F.timestamp_seconds(F.lit(NEVER_UPDATED_EPOCH))


def audit_columns(load_instant: Column | None = None) -> dict[str, Column]:
    """``lh_created_date`` = the load instant, ``lh_updated_date`` = never."""
    instant = load_instant if load_instant is not None else F.current_timestamp()
    return {"lh_created_date": instant, "lh_updated_date": never_updated()}


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def sales_amount(price: Column, quantity: Column) -> Column:
    """Price times quantity as a double product, rounded half away from zero to six places."""
    return (price * quantity).cast(MONEY)


def partition_columns(order_date: Column) -> dict[str, Column]:
    """Monthly fact partition columns derived from the order day."""
    return {"part_year": F.year(order_date).cast("int"), "part_month": F.month(order_date).cast("int")}


def exact_mean(total: Column, count: Column, target_type: str) -> Column:
    """Mean as an exact decimal quotient, rounded half away from zero once."""
    quotient = total.cast("decimal(38,0)") / count.cast("decimal(38,0)")
    return F.when(count > 0, quotient.cast(target_type))


def exact_decimal_mean(total: Column, count: Column, target_type: str) -> Column:
    """Mean of decimal values from their exact sum and count."""
    return F.when(count > 0, (total / count.cast("decimal(20,0)")).cast(target_type))


def scrub_message(message: Column) -> Column:
    """Delete every character except ASCII letters, digits, space, newline and '.'."""
    return F.regexp_replace(message, f"[^{LOG_MESSAGE_KEEP}]", "")


def parse_flag(text: Column) -> Column:
    """Config flag text to boolean; unknown spellings and NULL give NULL."""
    word = F.lower(F.trim(text))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))


def parse_day(text: Column) -> Column:
    """``yyyy-M-d`` text to a date; any other text, empty or NULL gives NULL."""
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    return F.when(well_formed, F.try_to_date(text, "yyyy-M-d"))


def normalized_column_name(name: str) -> str:
    """The ``normalize_name`` rule for one column name held on the driver (schema metadata)."""
    import unicodedata

    spaced = "".join(ch if (unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd"
                            or ch == "_") else " " for ch in name)
    out = spaced.strip(" ").replace(" ", "_")
    while "__" in out:
        out = out.replace("__", "_")
    return out.lower()


def normalize_name(name: Column) -> Column:
    """Column name to a lower-case identifier.

    Characters other than Unicode letters, digits and ``_`` become spaces,
    outer spaces go, inner spaces become ``_``, runs of ``_`` shrink to one,
    and letters are lower-cased.  Applying it twice changes nothing.
    """
    spaced = F.regexp_replace(name, r"[^\p{L}\p{Nd}_]", " ")
    joined = F.regexp_replace(F.trim(spaced), " ", "_")
    return F.lower(F.regexp_replace(joined, "_+", "_"))


def parse_json_by_sample(text: Column, sample: str) -> Column:
    """Parse JSON text with the schema of a sample document; fields not in the sample are ignored.

    A field that is a whole number in the sample is typed as an integer, so a
    later fractional value reads as NULL: prefer a declared schema.
    """
    return F.from_json(text, F.schema_of_json(F.lit(sample)))


def fill_url_template(template: Column, *values: Column) -> Column:
    """Fill the ``%s`` slots of a URL template in order; a NULL value prints as ``null``.

    Unlike ``format_string`` this treats every other ``%`` as plain text, and a
    missing slot simply drops its value.
    """
    parts = F.split(template, "%s", len(values) + 1)
    out = F.coalesce(F.try_element_at(parts, F.lit(1)), F.lit(""))
    for i, value in enumerate(values):
        slot = F.try_element_at(parts, F.lit(i + 2))
        out = F.concat(out, F.when(slot.isNotNull(), F.concat(F.coalesce(value, F.lit("null")), slot))
                       .otherwise(F.lit("")))
    return out


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero (negative when end < start)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    whole = micros - (micros % F.lit(1_000_000))
    return (whole / F.lit(1_000_000)).cast("bigint")
