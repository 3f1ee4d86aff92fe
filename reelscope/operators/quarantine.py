"""Everything an import loses: malformed batches, rejected rows and unreadable values.

Each loss names its file and row and keeps the raw text, so that it can be
repaired and delivered again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscope.functions import cleaning as C
from reelscope.functions.text import utrim
from reelscope.schemas import DATE_FIELDS, INTEGER_FIELDS, METRIC_FIELDS, PAYLOAD_FIELDS
from reelscope.sources.json_batches import typed_field
from reelscope.sources.layouts import bind_daily, bind_history

# Fields whose text must be read as something else.
READ_FIELDS = [*DATE_FIELDS, *METRIC_FIELDS, *INTEGER_FIELDS]
_LOSS = "struct<problem: string, field: string, raw_text: string>"
_SPACE = re.compile(r"[ \t\n\r]*")


def _losses(rejected: Column, unreadable: dict[str, tuple[Column, Column]]) -> Column:
    """The losses of one row, from whether it is rejected and each field's (is lost, raw text)."""
    none = F.lit(None).cast("string")
    found = [F.when(rejected, F.struct(F.lit("rejected").alias("problem"), none.alias("field"), none.alias("raw_text")).cast(_LOSS))]
    for name, (lost, raw) in unreadable.items():
        found.append(F.when(lost, F.struct(F.lit("unreadable").alias("problem"), F.lit(name).alias("field"), raw.alias("raw_text")).cast(_LOSS)))
    return F.inline(F.filter(F.array(*found), lambda x: x.isNotNull()))


def delivery_losses(bound: DataFrame, profile: str, source: str, file: str) -> DataFrame:
    """Losses of raw rows with named text cells: no handle or scrape date, and cells read as nothing or only in part."""
    unreadable = {}
    for name in READ_FIELDS:
        raw = F.col(name)
        if name in DATE_FIELDS:
            lost = C.clean_date(raw).isNull()
        else:
            read = {"acc_no": C.clean_smallint, "user_id": C.clean_integer}.get(name, C.clean_metric)
            lost = read(raw, profile).isNull() | ~utrim(raw).rlike(C.WHOLE_DECIMAL)
        unreadable[name] = (lost & (utrim(raw) != ""), raw)
    rejected = C.clean_trimmed_text(F.col("username")).isNull() | C.clean_date(F.col("scrape_date")).isNull()
    return bound.select(F.lit(source).alias("source"), F.col(file).alias("file"), "row_no", _losses(rejected, unreadable))


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_refuse, parse_int=str, parse_float=str)


def _members(text: str, at: int) -> Iterator[tuple[str | None, object, str]]:
    """(key, value, text as written) of the valid array or object that begins at ``at``; array elements have no key."""
    keyed, at = text[at] == "{", _SPACE.match(text, at + 1).end()
    while text[at] not in "]}":
        key = None
        if keyed:
            key, at = _DECODER.raw_decode(text, at)
            at = _SPACE.match(text, _SPACE.match(text, at).end() + 1).end()
        value, end = _DECODER.raw_decode(text, at)
        yield key, value, text[at:end]
        at = _SPACE.match(text, end).end()
        if text[at] == ",":
            at = _SPACE.match(text, at + 1).end()


def read_elements(batch: str) -> list[tuple[bool, list[str | None]]] | None:
    """(has a row key, text of each of READ_FIELDS) per element; None if the batch is no valid JSON array."""
    try:
        if not isinstance(_DECODER.decode(batch), list):
            return None
    except (ValueError, RecursionError):
        return None
    out = []
    for _, value, written in _members(batch, _SPACE.match(batch).end()):
        fields = {}
        if isinstance(value, dict):
            for key, v, raw in _members(written, 0):
                fields[key] = None if v is None else v if raw[0] == '"' else raw
        out.append((fields.get("row_key") is not None, [fields.get(name) for name in READ_FIELDS]))
    return out


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file", "row_no", "batch", "keyed", *READ_FIELDS]
    for b in batches:
        for file, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            elements = read_elements(text or "")
            if elements is None:
                rows = [(file, None, text, False, *[None] * len(READ_FIELDS))]
            else:
                # A lone half of a surrogate pair is valid JSON but no text.
                rows = [(file, k, None, keyed, *[v and v.encode("utf-8", "replace").decode() for v in values])
                        for k, (keyed, values) in enumerate(elements)]
            if rows:
                kinds = [pa.string(), pa.int64(), pa.string(), pa.bool_(), *[pa.string()] * len(READ_FIELDS)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def batch_losses(json_batches: DataFrame) -> DataFrame:
    """Losses of JSON batches: whole malformed ones, elements without a row key, and values of the wrong kind."""
    fields = ", ".join(f"{name} string" for name in READ_FIELDS)
    elements = json_batches.select(F.col("batch_id").cast("string"), "batch").mapInArrow(
        _elements, f"file string, row_no long, batch string, keyed boolean, {fields}")
    types: dict[str, T.DataType] = dict(PAYLOAD_FIELDS)
    unreadable = {name: (typed_field(F.col(name), name, types[name]).isNull() & (utrim(F.col(name)) != ""), F.col(name)) for name in READ_FIELDS}
    whole = F.col("row_no").isNull()
    losses = elements.select(F.lit("json").alias("source"), "file", "row_no", "batch", _losses(whole | ~F.col("keyed"), unreadable))
    return losses.withColumn("problem", F.when(whole, "bad_batch").otherwise(F.col("problem"))).withColumn(
        "raw_text", F.when(whole, F.col("batch")).otherwise(F.col("raw_text"))).drop("batch")


def import_losses(sheet_rows: DataFrame, workbook_rows: DataFrame, json_batches: DataFrame) -> DataFrame:
    """source, file, row_no, problem (bad_batch, rejected or unreadable), field and raw_text of everything lost."""
    sheets = delivery_losses(bind_daily(sheet_rows), C.DAILY, "sheet", "delivery")
    workbooks = delivery_losses(bind_history(workbook_rows), C.HISTORY, "workbook", "workbook")
    return sheets.unionByName(workbooks).unionByName(batch_losses(json_batches))
