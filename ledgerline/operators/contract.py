"""Schema contracts: compare a delivery's columns with the agreed ones.

A delivery conforms only when its column names and types equal the
contract's, element by element, in order and with equal length.  The
differences are reported as three lists so that a rejected file says exactly
what is wrong with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import normalize_name


def conforms(header: Column, types: Column, contract_header: Column, contract_types: Column) -> Column:
    """True only for an exact, ordered match of names and types (never NULL)."""
    same = (header == contract_header) & (types == contract_types)
    return F.coalesce(same, F.lit(False))


def missing_columns(header: Column, contract_header: Column) -> Column:
    """Contract names absent from the header, in contract order."""
    return F.filter(contract_header, lambda name: ~F.coalesce(F.array_contains(header, name), F.lit(False)))


def extra_columns(header: Column, contract_header: Column) -> Column:
    """Header names absent from the contract, in header order."""
    return F.filter(header, lambda name: ~F.coalesce(F.array_contains(contract_header, name), F.lit(False)))


def retyped_columns(header: Column, types: Column, contract_header: Column, contract_types: Column) -> Column:
    """Names in both whose type differs, in contract order.

    A name repeated in the header is judged by its first position.
    """
    def delivered_type(name: Column) -> Column:
        return F.try_element_at(types, F.array_position(header, name).cast("int"))

    pairs = F.arrays_zip(contract_header.alias("name"), contract_types.alias("type"))
    differing = F.filter(
        pairs,
        lambda p: (F.array_position(header, p["name"]) > 0)
        & ~F.coalesce(delivered_type(p["name"]) == p["type"], F.lit(False)))
    return F.transform(differing, lambda p: p["name"])


FITTING_TYPES = {"bigint": ["int"], "double": ["int", "bigint"]}  # narrower types that lose nothing


def reading_obstacles(header: Column, types: Column, contract_header: list[str], contract_types: list[str],
                      other_names: dict[str, str]) -> Column:
    """Why a file can't be read by the contract's column names; an empty array if it can.

    Names are compared as identifiers, after ``other_names`` are replaced.  Every contract
    column must occur once, with a type that fits; order and further columns don't matter.
    """
    def contract_name(name: Column) -> Column:
        name = normalize_name(name)
        return F.coalesce(*(F.when(name == other, F.lit(own)) for other, own in other_names.items()), name)

    none = F.array().cast("array<string>")
    columns = F.arrays_zip(F.transform(F.coalesce(header, none), contract_name).alias("name"),
                           F.coalesce(types, none).alias("type"))
    obstacles = []
    for name, kind in zip(contract_header, contract_types):
        found = F.filter(columns, lambda c: c["name"] == normalize_name(F.lit(name)))
        delivered = F.get(found, 0)["type"]
        fits = F.coalesce(delivered.isin(kind, *FITTING_TYPES.get(kind, [])), F.lit(False))
        obstacles.append(F.when(F.size(found) != 1, F.concat(F.lit(f"{name} occurs "), F.size(found).cast("string"), F.lit(" times")))
                         .when(~fits, F.concat(F.lit(f"{name} has type "), F.coalesce(delivered, F.lit("unknown")))))
    return F.array_compact(F.array(*obstacles))


def text_array(values: list[str]) -> Column:
    """A literal ``array<string>``."""
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def compare_with_contract(files: DataFrame, contract_header: list[str] | Column,
                          contract_types: list[str] | Column) -> DataFrame:
    """Attach ``conforms`` and the three difference lists to every delivered file.

    ``files`` has ``header`` and ``types`` arrays.  The contract is a single
    row of configuration: pass it as Python lists (literals) or as scalar
    subquery columns.
    """
    h, t = F.col("header"), F.col("types")
    ch = contract_header if isinstance(contract_header, Column) else text_array(contract_header)
    ct = contract_types if isinstance(contract_types, Column) else text_array(contract_types)
    # Subqueries cannot sit inside the lambdas below, so the contract is projected first.
    staged = files.withColumns({"_contract_header": ch, "_contract_types": ct})
    ch, ct = F.col("_contract_header"), F.col("_contract_types")
    return staged.withColumns({
        "conforms": conforms(h, t, ch, ct),
        "missing_columns": missing_columns(h, ch),
        "extra_columns": extra_columns(h, ch),
        "retyped_columns": retyped_columns(h, t, ch, ct),
    }).drop("_contract_header", "_contract_types")


def schema_differences(actual: T.StructType, expected: T.StructType) -> list[str]:
    """Human-readable differences between a read schema and a declared one.

    Names, case, order, types and nullability all count; an empty list means
    the schemas are equal.
    """
    out = []
    a_names = [f.name for f in actual.fields]
    e_names = [f.name for f in expected.fields]
    missing = [n for n in e_names if n not in a_names]
    extra = [n for n in a_names if n not in e_names]
    if missing:
        out.append("missing " + ", ".join(missing))
    if extra:
        out.append("extra " + ", ".join(extra))
    a_types = {f.name: f for f in actual.fields}
    for f in expected.fields:
        g = a_types.get(f.name)
        if g is not None and g.dataType != f.dataType:
            out.append(f"retyped {f.name} {g.dataType.simpleString()} != {f.dataType.simpleString()}")
        elif g is not None and g.nullable != f.nullable:
            out.append(f"nullability of {f.name}")
    if not missing and not extra and a_names != e_names:
        out.append("reordered columns")
    return out
