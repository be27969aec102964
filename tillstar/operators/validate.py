"""Row contracts: declare fields with cleaning rules, then split a frame.

A :class:`Contract` is an ordered list of :class:`Field` s. Each field has a
rule: a function from the raw row (a mapping of column name to ``Column``)
to an :class:`Outcome` -- the cleaned value and a boolean saying whether the
field passes. Rules are plain column expressions, so a user can supply any
contract (including rules that read other fields of the same row) and it
still runs as one projection inside whole-stage code generation.

Validation needs no shuffle: :meth:`Contract.annotate` adds cleaned values,
per-field flags and a row verdict in one projection; valid rows, rejected
raw rows and per-field error records are three projections of that frame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE = "__v_"
OK = "__ok_"
VALID = "__valid"

_NUMERIC_RAW = ("long", "int", "bigint", "integer", "double")


@dataclass(frozen=True)
class Outcome:
    """Cleaned value of one field and whether the field passes."""

    value: Column
    ok: Column


RawRow = Mapping[str, Column]


@dataclass(frozen=True)
class Field:
    """One contract field.

    ``dtype`` is the Spark type of the cleaned value (DDL string), ``raw_type``
    the type the raw column has when it must be created because the input
    lacks it (only allowed when ``optional``). ``message`` describes a
    failure in the error records.
    """

    name: str
    dtype: str
    rule: Callable[[RawRow], Outcome]
    message: str
    raw_type: str = "string"
    optional: bool = False


@dataclass(frozen=True)
class Contract:
    """An ordered set of fields that every valid row must satisfy."""

    dataset: str
    fields: tuple[Field, ...]
    row_id: str | None = None
    #: Annotation columns by input schema. Column expressions are unresolved
    #: trees that any frame with that schema can reuse, so the rules are built
    #: once per contract instead of once per query.
    _built: dict[tuple, list[Column]] = field(default_factory=dict, init=False, repr=False, compare=False)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        """Schema of the valid rows."""
        return T.StructType.fromDDL(", ".join(f"`{f.name}` {f.dtype}" for f in self.fields))

    def raw_row(self, df: DataFrame) -> dict[str, Column]:
        """Raw values by name: every input column, plus absent optional fields as nulls.

        A field whose raw type is numeric but arrives as text is read with an
        integer or decimal pattern, so text input is parsed instead of failing.
        """
        from tillstar.functions.numbers import read_decimal, read_integer

        types = {f.name: f.dataType for f in df.schema.fields}
        row: dict[str, Column] = {name: F.col(_quote(name)) for name in df.columns}
        for f in self.fields:
            if f.name not in types:
                if not f.optional:
                    raise ValueError(f"{self.dataset}: required column {f.name!r} is missing")
                row[f.name] = F.lit(None).cast(f.raw_type)
            elif f.raw_type in _NUMERIC_RAW and isinstance(types[f.name], T.StringType):
                reader = read_decimal if f.raw_type == "double" else read_integer
                row[f.name] = reader(F.col(_quote(f.name))).cast(f.raw_type)
        return row

    def project(self, df: DataFrame) -> DataFrame:
        """Raw values of the contract fields only, in contract order.

        Extra input columns are dropped; absent optional fields become nulls
        of their raw type. Nothing is cleaned or checked.
        """
        row = self.raw_row(df)
        return df.select([row[f.name].alias(f.name) for f in self.fields])

    def annotate(self, df: DataFrame) -> DataFrame:
        """Input columns plus cleaned values, per-field flags and the row verdict."""
        key = tuple((f.name, f.dataType.simpleString()) for f in df.schema.fields)
        columns = self._built.get(key)
        if columns is None:
            row = self.raw_row(df)
            outcomes = {f.name: f.rule(row) for f in self.fields}
            values = [outcomes[f.name].value.cast(f.dtype).alias(VALUE + f.name) for f in self.fields]
            oks = [F.coalesce(outcomes[f.name].ok, F.lit(False)) for f in self.fields]
            flags = [ok.alias(OK + f.name) for ok, f in zip(oks, self.fields)]
            verdict = reduce(lambda a, b: a & b, oks).alias(VALID)
            columns = [*[F.col(_quote(c)) for c in df.columns], *values, *flags, verdict]
            self._built[key] = columns
        return df.select(*columns)

    def fingerprint(self, df: DataFrame) -> str:
        """Short hash of the rules as applied to ``df``'s schema.

        Long-lived outputs (stream checkpoints and sinks) are kept per
        fingerprint, so changed rules start a new stream instead of resuming
        one whose sink holds rows judged by the old rules.
        """
        import hashlib

        self.annotate(df)
        key = tuple((f.name, f.dataType.simpleString()) for f in df.schema.fields)
        text = "|".join(str(c) for c in self._built[key])
        return hashlib.sha1(text.encode()).hexdigest()[:12]

    # -- projections of an annotated frame ------------------------------------

    def valid_rows(self, annotated: DataFrame) -> DataFrame:
        """Cleaned, typed rows that pass every field.

        The rows come out of ``inline`` over a one-element array that is
        null for rejected rows, not out of a filter: a filter on the verdict
        would be pushed below the annotating projection and re-evaluate
        every rule, while the generator reads the verdict and the values
        from a single projection in which shared rule parts are computed
        once.
        """
        values = F.struct(*[F.col(VALUE + f.name).alias(f.name) for f in self.fields])
        return annotated.select(F.inline(F.when(F.col(VALID), F.array(values))))

    def rejected_rows(self, annotated: DataFrame, raw_columns: list[str]) -> DataFrame:
        """The original raw rows that fail at least one field, unchanged."""
        return annotated.where(~F.col(VALID)).select([F.col(_quote(c)) for c in raw_columns])

    def failed_fields(self) -> Column:
        """Names of the failing fields of an annotated row, in contract order."""
        names = [F.when(~F.col(OK + f.name), F.lit(f.name)) for f in self.fields]
        return F.array_compact(F.array(*names))

    def row_key(self, raw_columns: list[str]) -> Column:
        """Identity of a raw row: the contract's id column, else a hash of the raw row."""
        if self.row_id and self.row_id in raw_columns:
            return F.col(_quote(self.row_id))
        return F.xxhash64(*[F.col(_quote(c)) for c in raw_columns])

    def key_name(self, raw_columns: list[str]) -> str:
        """Name of the column that :meth:`row_key` fills."""
        return self.row_id if self.row_id and self.row_id in raw_columns else "row_id"

    def error_records(self, annotated: DataFrame, raw_columns: list[str]) -> DataFrame:
        """One record per failing field of each rejected row, with the raw input."""
        row = {c: F.col(_quote(c)) for c in raw_columns}
        items = []
        for f in self.fields:
            raw = row.get(f.name, F.lit(None))
            items.append(
                F.when(
                    ~F.col(OK + f.name),
                    F.struct(
                        F.lit(f.name).alias("field"),
                        raw.cast("string").alias("input"),
                        F.lit(f.message).alias("message"),
                    ),
                )
            )
        return annotated.where(~F.col(VALID)).select(
            self.row_key(raw_columns).alias(self.key_name(raw_columns)),
            F.inline(F.array_compact(F.array(*items))),
        )


def split(contract: Contract, df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid rows, rejected raw rows and error records of ``df``.

    Each of the three is a lazy projection of the same annotation; callers
    that write all three should stage the annotation once (see
    :func:`tillstar.plans.jobs.process_dataset`).
    """
    annotated = contract.annotate(df)
    raw_columns = list(df.columns)
    return (
        contract.valid_rows(annotated),
        contract.rejected_rows(annotated, raw_columns),
        contract.error_records(annotated, raw_columns),
    )


def validate_split(contract: Contract, df: DataFrame, key: str | None = None) -> DataFrame:
    """Each input row once: its key, ``side`` (valid or rejected) and failing fields."""
    annotated = contract.annotate(df)
    key_col = F.col(_quote(key)) if key else contract.row_key(list(df.columns)).alias("row_id")
    return annotated.select(
        key_col,
        F.when(F.col(VALID), F.lit("valid")).otherwise(F.lit("rejected")).alias("side"),
        contract.failed_fields().alias("failed_fields"),
    )


def _quote(name: str) -> str:
    return f"`{name}`"
