"""Validate raw string data and convert it to typed rows according to a table spec."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from wayledger.functions import parsing
from wayledger.operators import constraints
from wayledger.operators.joins import (
    HotKeys,
    LookupTable,
    estimate_hot_keys,
    lookup_join,
    sparse_lookup_join,
    union_all,
    semi_join,
    anti_join,
)
from wayledger.session import settle_as_table
from wayledger.specs import Field, FieldType, TableSpec

VALIDATION_COLUMNS = ("reason", "failed_column", "delivered")


def _parse_valid_field(field: Field, column: str) -> Column:
    """Parse ``column`` into the field's Silver value, assuming the row passed validation."""
    if field.kind is not FieldType.TEXT:
        return constraints.FORMATS_BY_TYPE[field.kind].value(column)
    return parsing.trimmed(column) if field.required else parsing.blank_to_null(column)


@cache
def typed_value(field: Field) -> Column:
    """Parse a field of an unvalidated row into its Silver value, or null if it is unparseable."""
    if field.kind is not FieldType.TEXT:
        return constraints.FORMATS_BY_TYPE[field.kind].parse(field.name)
    return _parse_valid_field(field, field.name)


@cache
def _build_silver_columns(spec: TableSpec) -> tuple[Column, ...]:
    return tuple(
        _parse_valid_field(field, field.name).alias(field.name)
        for field in spec.kept_fields
    )


@cache
def _build_derived_columns(spec: TableSpec) -> tuple[Column, ...]:
    return tuple(c.expression().cast(c.data_type).alias(c.name) for c in spec.derived)


def select_typed_keys(
    raw: DataFrame, spec: TableSpec, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the typed ``keys`` of every raw row, including invalid rows."""
    return raw.select(*keep, *(typed_value(spec.field(key)).alias(key) for key in keys))


def find_hot_foreign_keys(raw: DataFrame, spec: TableSpec) -> HotKeys:
    """Estimate the hot foreign key values in a scan of a child table."""
    return estimate_hot_keys(select_typed_keys(raw, spec, [spec.link]))


def materialize_duplicate_keys(
    raw: DataFrame,
    spec: TableSpec,
    scope: Sequence[str] = (),
    rivals: DataFrame | None = None,
) -> DataFrame:
    """Return the unique key values duplicated across ``raw`` and any typed rows in ``rivals``.

    The result is materialized so Spark knows its size when planning the join. It is almost always
    small enough to broadcast, which avoids shuffling the wide rows.
    """
    keys = select_typed_keys(raw, spec, spec.unique, scope)
    if rivals is not None:
        keys = keys.union(rivals.select(*keys.columns))
    return settle_as_table(
        constraints.find_duplicate_keys(keys, keys.columns).select(*keys.columns)
    )


def find_orphan_keys(
    raw: DataFrame, spec: TableSpec, parents: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Materialize the distinct foreign keys of a child table that have no match in ``parents``.

    Only key columns are shuffled. There are far fewer orphan keys than parents, so
    :func:`classify` can broadcast them instead of shuffling the wide rows.
    """
    foreign_keys = select_typed_keys(raw, spec, [spec.link], scope).distinct()
    return settle_as_table(
        foreign_keys.join(parents, foreign_keys.columns, "left_anti")
    )


def find_orphan_keys_by_table(
    children: Mapping[TableSpec, DataFrame], parents: DataFrame, foreign_key: str
) -> dict[TableSpec, DataFrame]:
    """Like :func:`find_orphan_keys` for several child tables, but shuffle the parents only once.

    Each key gets a bitmask of the tables that contain it. The lowest bit is the parent table.
    """
    if not children:
        return {}
    bits = {spec: 2 << i for i, spec in enumerate(children)}
    keys_by_bit = {
        bits[spec]: select_typed_keys(raw, spec, [foreign_key])
        for spec, raw in children.items()
    }
    tagged_keys = union_all(
        df.selectExpr(foreign_key, f"{bit} AS holders")
        for bit, df in {1: parents, **keys_by_bit}.items()
    )
    key_masks = tagged_keys.groupBy(foreign_key).agg(expr("bit_or(holders) AS holders"))
    orphans = settle_as_table(key_masks.filter("(holders & 1) = 0"))
    return {
        spec: orphans.filter(f"(holders & {bits[spec]}) > 0").select(foreign_key)
        for spec in children
    }


def select_valid_rows(
    raw: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that pass all row rules, typed and with derived columns. Does not shuffle."""
    typed_df = raw.filter(constraints.obeys_row_rules(spec)).select(
        *keep, *_build_silver_columns(spec)
    )
    return typed_df.select("*", *_build_derived_columns(spec))


def clean_table(
    raw: DataFrame, spec: TableSpec, parents: DataFrame | None = None, hot: HotKeys = ()
) -> DataFrame:
    """Return the valid rows that also satisfy the unique and foreign key constraints.

    All rows whose key is duplicated in ``raw`` are dropped, since there is no way to tell which is
    correct. The foreign key is checked only if ``parents`` is given. ``hot`` accepts the result of
    :func:`find_hot_foreign_keys`.
    """
    valid_df = select_valid_rows(raw, spec)
    if spec.unique:
        valid_df = anti_join(
            valid_df, materialize_duplicate_keys(raw, spec), spec.unique
        )
    return (
        valid_df if parents is None else semi_join(valid_df, parents, [spec.link], hot)
    )


def _build_flag_lookup(
    keys: DataFrame, spec: TableSpec, flag: str, hot: HotKeys = ()
) -> LookupTable:
    """Build a lookup table from distinct typed ``keys`` that sets ``flag`` on matching rows."""
    keys = keys.withColumnsRenamed(
        {c: f"_key_{c}" for c in keys.columns if c in spec.raw_columns}
    )
    return LookupTable(keys.withColumn(flag, lit(True)), keys.columns, hot)


def _build_error_struct(reason: str, column: str) -> Column:
    return struct(lit(reason).alias("reason"), lit(column).alias("failed_column"))


@cache
def _get_first_error(spec: TableSpec, check_parent: bool, check_unique: bool) -> Column:
    rules = list(constraints.row_rules(spec))
    if check_parent:
        rules.insert(
            0, constraints.Rule(constraints.ORPHAN, spec.link, isnull("_parent"))
        )
    if check_unique:
        is_duplicate = isnotnull("_shared")
        rules.append(
            constraints.Rule(constraints.DUPLICATE_KEY, spec.unique[-1], is_duplicate)
        )
    return coalesce(
        *(
            when(rule.broken, _build_error_struct(rule.reason, rule.column))
            for rule in rules
        )
    )


@cache
def _build_validated_columns(spec: TableSpec) -> tuple[Column, ...]:
    is_valid = isnull("_fault")

    def parse_field(field: Field) -> Column:
        parsed = _parse_valid_field(field, f"_raw.{field.name}")
        return parsed if field.name == spec.link else when(is_valid, parsed)

    columns = (parse_field(field).alias(field.name) for field in spec.kept_fields)
    return (*columns, when(~is_valid, col("_raw")).alias("delivered"))


def classify(
    raw: DataFrame,
    spec: TableSpec,
    parents: DataFrame | None = None,
    hot: HotKeys = (),
    *,
    keep: Sequence[str] = (),
    scope: Sequence[str] = (),
    check_unique: bool = True,
    shared: DataFrame | None = None,
    orphans: DataFrame | None = None,
) -> DataFrame:
    """Return each raw row once with its validation result, using the rules of :func:`clean_table`.

    Valid rows have their Silver values and a null ``reason``. Rejected rows have their trimmed
    ``spec.link`` key, the first applicable ``reason``, the ``failed_column`` and all raw values in
    the ``delivered`` struct. ``parents`` must be unique on ``spec.link``. Duplicates and parents
    are matched only within equal ``scope`` values. The ``scope`` and ``keep`` columns pass through.

    ``shared`` accepts a precomputed result of :func:`materialize_duplicate_keys`. ``orphans``
    accepts the result of :func:`find_orphan_keys` in place of ``parents``, which avoids shuffling
    a large table.
    """
    check_unique = check_unique and bool(spec.unique)
    check_parent = parents is not None or orphans is not None
    join_keys = {
        f"_key_{name}": typed_value(spec.field(name))
        for name in (spec.link, *spec.unique)
    }
    violation_lookups = []
    if check_unique:
        violation_lookups.append(
            _build_flag_lookup(
                shared or materialize_duplicate_keys(raw, spec, scope), spec, "_shared"
            )
        )
    if orphans is not None:
        violation_lookups.append(
            _build_flag_lookup(orphans.select(spec.link, *scope), spec, "_orphan", hot)
        )
    df = sparse_lookup_join(raw.withColumns(join_keys), *violation_lookups)
    if orphans is not None:
        keys_not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in (spec.link, *scope)
        )
        df = df.withColumn(
            "_parent", expr(f"if({keys_not_null} AND _orphan IS NULL, true, NULL)")
        )
    elif parents is not None:
        parent_lookup = _build_flag_lookup(
            parents.select(spec.link, *scope), spec, "_parent"
        )
        df = lookup_join(df, parent_lookup.table, parent_lookup.keys, "left", hot)
    # Passing the row as one struct makes Spark generate separate methods for checks and conversions.
    # A single method would exceed the JVM's JIT size limit and run several times slower.
    passthrough_columns = [*keep, *scope]
    validated_df = df.select(
        *passthrough_columns,
        _get_first_error(spec, check_parent, check_unique).alias("_fault"),
        expr(f"struct({', '.join(spec.raw_columns)}) AS _raw"),
    )
    typed_df = validated_df.select(
        *passthrough_columns, *_build_validated_columns(spec), "_fault.*"
    )
    return typed_df.select("*", *_build_derived_columns(spec))


def with_row_id(df: DataFrame, name: str, after: int = 0) -> DataFrame:
    """Prepend a surrogate key greater than ``after``, unique even for identical rows.

    Does not shuffle. The ids have gaps and depend on partitioning, so materialize them before use.
    """
    return df.select((monotonically_increasing_id() + (after + 1)).alias(name), "*")
