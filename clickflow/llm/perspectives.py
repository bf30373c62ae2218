"""Dialogues as training examples, rendered once from the perspective of every participant.

In a participant's perspective its own turns are those of the assistant, which are trained on, and all
others are turns of users with their names. What was said can't forge a turn: where a text or a name has
"<|", a backslash goes between the two signs, and one more where backslashes stand there already, so that
taking one away gives the text back. Turns are rendered before they are put together. A dialogue is put
together in chunks of CHUNK turn numbers, so that a very long one is never held by one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers in a chunk of a dialogue.
CHUNK = 64


def _unmarked(text: Column) -> Column:
    """Text in which nothing reads as the beginning of a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def rotate_perspectives(turns: DataFrame, observers: tuple[str, ...] = ("system",), conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """Render each dialogue for every speaker in it, but for observers, who only give context.

    Returns the conversation column, assistant (whose perspective it is), chunk (long, from 0), text, and
    trained: the spans (start, end) of text, in characters, that are trained on. Turns are ordered by
    number, then speaker, then text; a turn without number comes first. Repeated rows count once. A null
    speaker is a user without a name, never an assistant; a null text is empty. Each chunk has a row for
    every speaker of the whole dialogue, also where that speaker is silent.
    """
    said = turns.select(F.col(conversation).alias("_in"), F.col(turn).cast("long").alias("_at"), F.col(speaker).cast("string").alias("_who"), _unmarked(F.coalesce(text, F.lit(""))).alias("_said")).distinct()
    speakers = turns.select(F.col(conversation).alias("_in"), F.col(speaker).cast("string").alias("assistant")).where(F.col("assistant").isNotNull() & ~F.col("assistant").isin(*observers)).distinct()
    name = F.translate(_unmarked(F.col("_who")), "\r\n", "  ")  # a name stays on its line
    own = F.coalesce(F.col("_who") == F.col("assistant"), F.lit(False))
    head = F.when(own, F.lit("<|assistant|>\n")).when(F.col("_who").isin(*observers), F.concat(F.lit("<|"), "_who", F.lit("|>\n"))).otherwise(F.concat(F.lit("<|user|>"), F.coalesce(F.concat(F.lit(" "), name), F.lit("")), F.lit("\n")))
    rendered = said.join(speakers.withColumnRenamed("_in", "_of"), F.col("_in").eqNullSafe(F.col("_of"))).select("_in", "assistant", F.coalesce(F.floor(F.col("_at") / CHUNK), F.lit(0)).alias("chunk"), F.struct("_at", "_who", "_said", head.alias("head"), own.alias("own")).alias("turn"))
    chunks = rendered.groupBy("_in", "assistant", "chunk").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = F.transform("turns", lambda t: F.concat(t["head"], t["_said"], F.lit("<|end|>\n")))
    sizes = F.transform(whole, F.length)
    begins = F.transform("turns", lambda t, i: F.aggregate(F.slice(sizes, 1, i), F.lit(0), lambda s, n: s + n) + F.length(t["head"]))
    # What is trained on holds the mark that ends the turn.
    spans = F.transform(F.arrays_zip(F.col("turns").alias("turn"), begins.alias("start")), lambda x: F.struct(x["turn"]["own"].alias("own"), x["start"].alias("start"), (x["start"] + F.length(x["turn"]["_said"]) + 7).alias("end")))
    trained = F.transform(F.filter(spans, lambda s: s["own"]), lambda s: F.struct(s["start"], s["end"]))
    return chunks.select(F.col("_in").alias(conversation), "assistant", "chunk", F.array_join(whole, "").alias("text"), trained.alias("trained"))
