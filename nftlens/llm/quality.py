"""Line-first quality rules as plain column expressions.

Rules judge single lines: shouting, symbols, navigation, boilerplate and
missing punctuation.  Failing lines go, and a document that loses too much of
its text that way is rejected, as is one that is too short or repeats itself.
Everything runs inside the JVM; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

#: Separators of navigation, each a word of its own.
SEPARATOR = r"(?<!\S)[|»›•·](?!\S)"

#: Phrases of page furniture.  Notices run on to the end of their sentence;
#: the others also begin ordinary sentences and count as they stand.
BOILERPLATE = (
    r"(?i)^(?:\W*(?:(?:(?:accept (?:all )?cookies|we use cookies|this (?:web)?site uses cookies|all rights reserved"
    r"|copyright ?\(c\)|skip to (?:main )?content|(?:please )?enable javascript)\b|(?:copyright ?)?©)"
    r"[^.!?]{0,80}[.!?]*"
    r"|(?:privacy policy|terms (?:of (?:use|service)|and conditions)|(?:sign (?:in|up)|log ?in)(?: to your account)?"
    r"|subscribe(?: to (?:our|the) newsletter)?|share (?:this|on)|read more|click here)\b))+"
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in runs of ``window`` words found twice or more."""

    def covered(grams: Column) -> Column:
        ranked = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        places = let(ranked, lambda r: F.filter(
            F.transform(r, lambda x, k: F.when(
                F.coalesce(F.get(r, k - 1)["g"] == x["g"], F.lit(False))
                | F.coalesce(F.get(r, k + 1)["g"] == x["g"], F.lit(False)), x["i"])),
            lambda i: i.isNotNull()))
        return F.aggregate(
            F.sort_array(places), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + window - F.greatest(i, a["end"])).alias("n"),
                                  (i + window).alias("end")),
            lambda a: a["n"])

    def counted(words: Column) -> Column:
        grams = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1),
                            lambda i: F.xxhash64(F.slice(words, i, window)))
        count = let(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0))
        return F.when(F.size(words) > window, count).otherwise(0).cast("long")

    # Filters on the result may be moved below the column that holds the words.
    return let(words, counted)


def line_fails(line: Column) -> Column:
    """Whether a line is no prose.

    * shouting: capitals only, four words or more;
    * symbols: one for every ten characters or more;
    * navigation: two separators or more, and one for every three other words;
    * boilerplate: phrases of page furniture make up half of it or more;
    * punctuation: twenty words or more without any.
    """
    size = F.length(line)
    symbols = size - F.length(F.regexp_replace(line, r"[#*$%&|<>!~^=_{}\\]", ""))
    n_words = F.size(words_of(line))
    return (((line == F.upper(line)) & (line != F.lower(line)) & (n_words >= 4))
            | (symbols * 10 >= size) & (n_words >= 2)
            | line.rlike(r"[|»›•·]") & let(F.regexp_count(line, F.lit(SEPARATOR)), lambda n: (n >= 2) & (n * 4 >= n_words))
            | line.rlike(BOILERPLATE) & (F.length(F.regexp_extract(line, BOILERPLATE, 0)) * 2 >= size)
            | (n_words >= 20) & ~line.rlike(r"[.!?:;,…。！？،؟।]"))


def judge_quality(docs: DataFrame, text_col: str = "text", least_words: int = 20,
                  most_repeated_pct: int = 30, least_left_pct: int = 50) -> DataFrame:
    """``docs`` with measures, verdicts and the cleaned text of every row.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words, or more than
    ``most_repeated_pct`` percent of them in repeated runs), ``clean_text``
    (without failing lines) and ``kept``: false if ``base_failed`` or if
    cleaning leaves less than ``least_left_pct`` percent of the characters.
    They replace columns of the same names.  A null text counts as empty and
    is rejected; repeated rows are judged alike; an empty table stays empty.
    """
    given = [c for c in docs.columns if c not in
             ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "base_failed", "clean_text", "kept")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(*given, text.alias("_text"), words_of(text).alias("_words"),
                        F.split(text, "\n").alias("_lines"))
    full = F.filter("_lines", lambda x: x.rlike(r"[^ \t-\r]"))
    measured = split.select(
        *given, "_text", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.array_join(F.filter("_lines", lambda x: ~line_fails(x)), "\n").alias("clean_text"))
    failed = (F.col("n_words") < least_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated_pct)
    left = F.length("clean_text") * 100 >= F.length("_text") * least_left_pct
    return measured.select(
        *given, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "clean_text", (~failed & left).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their cleaned text and the other
    columns as they are."""
    judged = judge_quality(docs.select(F.struct(*docs.columns).alias("_row"), text_col), text_col)
    return judged.where("kept").select(*[
        F.col("clean_text" if c == text_col else f"_row.`{c}`").alias(c) for c in docs.columns])
