"""Token counts of the fields of a text, with each text encoded once, as a whole.

The tokenizer's offsets say which characters a token stands for. These spans are joined with those of the
fields. A token that crosses a boundary goes to one field by a rule: "start", the field with its first
character, or "most", the field with most of its characters, the earlier one of equals. So the counts
of all fields add up to that of the whole text, which they wouldn't if fields were encoded apart.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .token_ids import worker_tokenizer


def _characters(data: np.ndarray) -> np.ndarray:
    """How many characters of UTF-8 text begin before each byte."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def count_field_tokens(documents: DataFrame, definition: str, fields: Column, rule: str = "most", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of each field of each text.

    definition is a tokenizer's JSON text (see WordTokenizer). fields: an array of structs (name, start,
    end) in characters from 0, end excluded, in ascending order and apart from each other. Returns the id
    column, field (string) and n_tokens (long) with a row for every field, also without tokens, and one with
    a null field for tokens in none, if there are any. A null text or null fields give no rows of fields.
    """
    if rule not in ("start", "most"):
        raise ValueError(f"unknown rule {rule!r}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition, with_spans=True)
        for batch in batches:
            for row, end, data, offsets, first, last in tokenizer.spans(batch.column("_text")):
                chars = _characters(data)
                at = chars[offsets]
                lists = batch.column("_fields").slice(row, end - row)
                per_doc = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                doc, flat = np.repeat(np.arange(end - row), per_doc), lists.flatten()
                low, high = (np.minimum(flat.field(i).to_numpy(zero_copy_only=False) + at[doc], at[doc + 1]) for i in (1, 2))
                first, last = chars[first], np.maximum(chars[last], chars[first] + 1)
                full = np.flatnonzero(low < high)
                low, high = low[full], high[full]
                if len(full):
                    field = np.searchsorted(low, first, "right") - 1  # the last field that begins at or before the token
                    inside = (field >= 0) & (first < high[field])
                    if rule == "most":
                        after = np.minimum(field + 1, len(full) - 1)
                        here = np.where(inside, np.minimum(last, high[field]) - first, 0)
                        there = np.where(after > field, np.minimum(last, high[after]) - np.maximum(first, low[after]), 0)
                        field, inside = np.where(there > here, after, field), inside | (there > 0)
                else:
                    field, full, inside = np.zeros(len(first), np.int64), np.zeros(1, np.int64), np.zeros(len(first), bool)
                none = np.bincount(np.searchsorted(at, first[~inside], "right") - 1, minlength=end - row)
                ids = batch.column("_id").slice(row, end - row)
                outside = np.flatnonzero(none)
                for of, names, n in ((doc, flat.field(0), np.bincount(full[field[inside]], minlength=len(doc))), (outside, pa.nulls(len(outside), pa.string()), none[outside])):
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(of)), names, pa.array(n)], ["_id", "field", "n_tokens"])

    named = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"), F.when(F.col(text_column).isNotNull(), fields).cast("array<struct<name:string,start:bigint,end:bigint>>").alias("_fields"))
    return named.mapInArrow(count, named.select("_id").schema.add("field", "string").add("n_tokens", "long")).withColumnRenamed("_id", id_column)
