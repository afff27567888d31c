"""One dialogue seen by each of its speakers: training texts with that speaker as the assistant.

For every participant the dialogue is rendered once: the participant's turns as
assistant, all others as users under their names, system turns as they are. The
mask marks the parts to learn from, the participant's own turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns of one rendered section; longer dialogues are cut into several, so no group grows without bound.
SECTION_TURNS = 200
SYSTEM = "system"
OWN_HEAD, SYSTEM_HEAD, END = "<|assistant|>\n", "<|system|>\n", "<|end|>"


def _plain(text: Column) -> Column:
    """Text that cannot be taken for one of the format's marks."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _user_head(name: Column) -> Column:
    return F.concat(F.lit("<|user "), _plain(name), F.lit("|>\n"))


def _frames(rows: DataFrame) -> DataFrame:
    """For each section of a dialogue that has several: all speakers with the place where
    the section begins in their text of the dialogue (``at``), and the earlier system turns.

    Texts are reduced to their lengths per section and name first, so a long dialogue is few rows here.
    """
    name, content = F.col("message.name"), F.col("message.content")
    dialogue = F.struct("key.conv_id", "key.single").alias("dialogue")
    turns = rows.select("key", dialogue, F.col("key.section").alias("section"), name.alias("name"), content.alias("content"), "message.turn")
    head = F.when(F.col("name") == SYSTEM, F.lit(SYSTEM_HEAD)).otherwise(_user_head(F.col("name")))
    size = F.length(head) + F.length("content") + len(END) + 1
    parts = turns.groupBy("dialogue", "section", "key", "name").agg(F.count("*").alias("n"), F.sum(size).alias("chars"))
    whole = Window.partitionBy("dialogue")
    parts = parts.withColumn("several", F.min("section").over(whole) < F.max("section").over(whole)).where("several")
    earlier = Window.orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column, *keys: F.coalesce(F.sum(column).over(earlier.partitionBy(*keys)), F.lit(0))
    sections = parts.groupBy("dialogue", "section", "key").agg(F.sum("chars").alias("chars"))
    sections = sections.withColumn("before", before("chars", "dialogue"))
    names = parts.where(F.col("name") != SYSTEM).select("dialogue", "name").distinct()
    each = sections.join(names, "dialogue").join(parts.select("dialogue", "section", "name", "n"), ["dialogue", "section", "name"], "left")
    # a speaker's own turns have another head than the same turns as a user's
    shift = before("n", "dialogue", "name") * (len(OWN_HEAD) - F.length(_user_head(F.col("name"))))
    speaker = F.struct("name", (F.col("before") + shift).alias("at"))
    speakers = each.select("dialogue", "section", "key", speaker.alias("speaker"))
    speakers = speakers.groupBy("dialogue", "section", "key").agg(F.array_sort(F.collect_list("speaker")).alias("speakers"))
    system = turns.where(F.col("name") == SYSTEM).groupBy("dialogue", "content").agg(F.min("turn").alias("turn"), F.min("section").alias("section"))
    system = system.join(speakers.select("dialogue").distinct(), "dialogue", "left_semi")
    system = system.groupBy("dialogue").agg(F.array_sort(F.collect_list(F.struct("turn", "section", "content"))).alias("system"))
    said = F.transform(
        F.filter("system", lambda m: m["section"] < F.col("section")),
        lambda m: F.concat(F.lit(SYSTEM_HEAD), m["content"], F.lit(END + "\n")),
    )
    return speakers.join(system, "dialogue", "left").select("key", "speakers", F.array_join(said, "").alias("system"))


def perspectives(turns: DataFrame, section_turns: int = SECTION_TURNS) -> DataFrame:
    """One row per section of a dialogue and participant of the dialogue: ``text`` and the spans to learn from.

    ``turns`` has (conv_id, turn, role, text). Returned are ``conv_id``,
    ``section``, ``speaker``, ``n_turns``, ``text`` and ``learn``, the (start, end)
    of the speaker's own words in code points, with the end mark. The texts of a
    speaker's sections, one after the other, are the whole dialogue, and ``learn``
    counts from its beginning; ``start`` is where the section begins in it, and
    ``system`` has the system turns of earlier sections. Turns with equal
    numbers are ordered by role and text, and repeated rows stay. A null role is
    the speaker ``unknown``, a null text is empty. A turn without a conversation
    or number is a dialogue of its own. Dialogues with system turns only have no
    participant and give no row.
    """
    alone = F.col("conv_id").isNull() | F.col("turn").isNull()
    rows = turns.select(
        # null parts of a struct are equal, so the key also serves joins
        F.struct(
            "conv_id",
            F.floor(F.col("turn") / section_turns).alias("section"),
            F.when(alone, F.xxhash64("turn", "role", "text")).alias("single"),
        ).alias("key"),
        F.struct(
            F.col("turn"), F.coalesce("role", F.lit("unknown")).alias("name"), _plain(F.col("text")).alias("content")
        ).alias("message"),
    )
    sections = rows.groupBy("key").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    names = F.array_sort(F.array_distinct(F.transform("messages", lambda m: m["name"])))
    here = F.transform(F.filter(names, lambda n: n != SYSTEM), lambda n: F.struct(n.alias("name"), F.lit(0).cast("long").alias("at")))
    each = sections.join(_frames(rows), "key", "left").select(
        "key", "messages", F.coalesce("system", F.lit("")).alias("system"), F.explode(F.coalesce("speakers", here)).alias("s")
    )
    each = each.select("key", "messages", "system", F.col("s.name").alias("speaker"), F.col("s.at").alias("start"))

    def add(seen: Column, m: Column) -> Column:
        own = m["name"] == F.col("speaker")
        head = (
            F.when(own, F.lit(OWN_HEAD))
            .when(m["name"] == SYSTEM, F.lit(SYSTEM_HEAD))
            .otherwise(_user_head(m["name"]))
        )
        start = seen["at"] + F.length(head)
        end = start + F.length(m["content"]) + len(END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("at"),
            F.array_append(seen["parts"], F.concat(head, m["content"], F.lit(END + "\n"))).alias("parts"),
            F.when(own, F.concat(seen["learn"], span)).otherwise(seen["learn"]).alias("learn"),
        )

    start = F.struct(
        F.col("start").alias("at"),
        F.array().cast("array<string>").alias("parts"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("learn"),
    )
    done = each.withColumn("done", F.aggregate("messages", start, add))
    return done.select(
        "key.conv_id",
        "key.section",
        "speaker",
        F.size("messages").alias("n_turns"),
        F.array_join("done.parts", "").alias("text"),
        F.col("done.learn").alias("learn"),
        "start",
        "system",
    )
