"""Skills that are asked for together, and skills that the fixed list lacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kempt.functions.tagging import WORD_CHAR, literal
from kempt.functions.vocabulary import SKILL_TERMS
from kempt.session import spread_for_cpu
from kempt.stored import stored

#: A word as written in lists of skills, such as C++, Node.js or scikit-learn.
_WORD = r"[\p{L}\p{N}](?:[\p{L}\p{N}+#]|[.-](?=[\p{L}\p{N}]))*"
#: What stands between two entries of such a list.
_JOINT = r"(?:\s*[,/&;]\s*(?:(?:and|or)\s+)?|\s+(?:and|or)\s+)"


def skill_sets(tagged: DataFrame, share: float = 0.01, terms: Sequence[str] = SKILL_TERMS) -> DataFrame:
    """Sets of two or more skills that at least ``share`` of the postings with skills name in full.

    A set is left out if all postings naming it share one more skill.  Returns skills (in the order of ``terms``, at most 63),
    size, Count and Share.

    Postings with the same skills are one row, a bit for each skill.  Sets then grow by one skill at a time, level by level:
    for a set and each later skill, the postings naming both are counted and the skills that they all share are added.
    If that adds an earlier skill, another way leads to the same set, so each set is reached once and none has to be remembered.
    """
    if len(terms) > 63:
        raise ValueError("a set of skills holds at most 63 different ones")
    named = tagged.where("skills IS NOT NULL").groupBy("skills").agg(F.count("*").alias("n"))
    bit = lambda i: F.lit(1 << i)
    labels = F.split("skills", ", ")
    mask = sum((F.when(F.array_contains(labels, term), bit(i)).otherwise(0) for i, term in enumerate(terms)), F.lit(0).cast("long"))
    rows = stored(named.select(mask.alias("mask"), "n").groupBy("mask").agg(F.sum("n").alias("n")))
    total, common = rows.agg(F.sum("n"), F.bit_and("mask")).first()
    found = tagged.sparkSession.createDataFrame([(common, total)] if total else [], "set long, Count long")
    places = F.array(*[bit(i) for i in range(len(terms))])
    # Each row is a posting's skills under a set that they contain; ``last`` is the bit the set grew by.
    level = rows.select(F.lit(common).cast("long").alias("set"), F.lit(0).cast("long").alias("last"), "mask", "n")
    while total:
        later = F.filter(places, lambda b: (b > F.col("last")) & (F.col("mask").bitwiseAND(b) != 0) & (F.col("set").bitwiseAND(b) == 0))
        grown = level.select("set", F.explode(later).alias("last"), "mask", "n")
        sets = grown.groupBy("set", "last").agg(F.sum("n").alias("Count"), F.bit_and("mask").alias("all"))
        earlier = F.col("last") - 1
        sets = stored(sets.where((F.col("Count") / F.lit(total) >= share) & (F.col("all").bitwiseAND(earlier) == F.col("set").bitwiseAND(earlier))))
        if sets.isEmpty():
            break
        found = found.union(sets.select("all", "Count"))
        level = stored(grown.join(sets, ["set", "last"]).select(F.col("all").alias("set"), "last", "mask", "n"))
    held = F.filter(F.array(*[F.struct(bit(i).alias("bit"), F.lit(term).alias("term")) for i, term in enumerate(terms)]), lambda t: F.col("set").bitwiseAND(t["bit"]) != 0)
    size = F.bit_count("set").cast("int")
    return found.where(size > 1).select(F.array_join(held["term"], ", ").alias("skills"), size.alias("size"), "Count", (F.col("Count") / F.lit(total)).alias("Share"))


def new_skills(df: DataFrame, share: float = 0.001, listed: float = 0.5, terms: Sequence[str] = SKILL_TERMS) -> DataFrame:
    """Terms that postings list right after a known skill (``SQL, Node.js and Excel``) but that ``terms`` lacks.

    Returns skill (its commonest spelling), Count (postings that list it so), postings (those that
    name it anywhere) and Share (Count of all postings).  At least ``share`` of all postings must list it, and ``listed`` of
    those naming it: words such as "we" follow a skill at times but stand elsewhere far more often.
    A term has a second word if the same one nearly always follows, as in Power BI.
    """
    texts = stored(spread_for_cpu(df.select("job_description")).select(F.monotonically_increasing_id().alias("id"), F.col("job_description").alias("text")))
    known = "|".join(literal(t) for t in sorted(terms, key=len, reverse=True))
    after = rf"(?i)(?<!{WORD_CHAR})(?:{known})(?={_JOINT}({_WORD}(?: {_WORD})?))"
    entries = texts.select("id", F.explode(F.regexp_extract_all("text", F.lit(after), F.lit(1))).alias("entry"))
    words = F.split("entry", " ")
    entries = entries.select("id", words[0].alias("word"), F.get(words, F.lit(1)).alias("next")).withColumn("key", F.lower("word"))
    entries = entries.where(~F.col("key").isin([t.lower() for t in terms])).dropDuplicates(["id", "key"])
    # One row for each spelling of a word with its follower, then one for each word.
    spelt = entries.groupBy("key", "word", "next").agg(F.count("*").alias("n"))
    by_next = spelt.withColumn("with_next", F.sum("n").over(Window.partitionBy("key", "next")))
    phrase = F.max_by(F.struct("next", "with_next"), F.when(F.col("next").isNotNull(), F.struct("with_next", "next", "n")))
    found = by_next.groupBy("key").agg(F.sum("n").alias("Count"), F.max_by("word", F.struct("n", "word")).alias("word"), phrase.alias("then"))
    total = texts.select(F.count("*")).scalar()
    found = stored(found.where(F.col("Count") / total >= share))
    naming = texts.select("id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))).alias("key"))
    naming = naming.join(found.select("key"), "key").groupBy("key").agg(F.count("*").alias("postings"))
    skill = F.when(F.col("then.with_next") >= 0.8 * F.col("Count"), F.concat_ws(" ", "word", "then.next")).otherwise(F.col("word"))
    kept = found.join(naming, "key").where(F.col("Count") >= listed * F.col("postings"))
    return kept.select(skill.alias("skill"), "Count", "postings", (F.col("Count") / total).alias("Share"))
