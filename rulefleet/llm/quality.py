"""Quality rules: a threshold table compiled into one projection.

Every measure is a column expression over the words and lines of a text, and
every rule a range for one measure, so a whole table of rules is one Spark
projection without user functions, joins or shuffles.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefleet.llm.text import let, words

# Common function words, a line or two for each language or group of close ones.
STOP_WORDS = """the of and to in is that for with was on are as it be by this from at or an
der die das und ist nicht ein eine zu den von mit sich des auf für im dem
le la les et est une dans que qui pour par sur pas du des au avec
el los las y en un una por con para del se no es al lo
il di che è e non per sono della nel da si gli i
o a os as do da em um uma não com mais dos na no ao
de het een van en dat niet te zijn voor met op er aan
och att det som på är av för den till inte med og til af ikke ikkje ei
w i z na nie się że do jest to v je se že a za ve sa s u su da
și în nu cu care este din pe ce la mai
bir ve bu da de için ile çok ne ama və üçün
és hogy nem egy az is de van meg ja on ei se että oli ning oma
yang dan di ini itu dengan untuk dari tidak ang ng sa mga at na ay
và của là có không được cho các một trong những với người
ya na wa kwa ni katika za la i el els amb per ir yra kad su un ir ka
и в не на что с по как это к из у за от для но і й у що з та до є
је у да се са на от е за ще ў што ды және мен бұл бір да нь бол байна
και το να η της ο του των που με για από είναι σε στο την τα δεν
في من على أن إلى عن التي الذي هذا هذه ما لا و مع كان
و در به از که این را با است برای کے میں کی ہے اور سے کا کو نے
של את על לא זה הוא עם גם כי אל היא יש או
के का की में है और से को पर यह कि ने एक भी नहीं हैं आहे आणि या व छ र मा को""".split()

# All characters but letters of scripts for which there is no list above.
_NOT_UNLISTED = r"[\P{L}\p{IsLatin}\p{IsCyrillic}\p{IsGreek}\p{IsArabic}\p{IsHebrew}\p{IsDevanagari}]+"


class Rule(NamedTuple):
    """A measure and the range in which a text is kept; None leaves an end open."""

    measure: str
    least: float | None = None
    most: float | None = None


# Length first: short texts and texts that mostly repeat themselves are never kept.
BASE_RULES = (
    Rule("n_words", least=50),
    Rule("repeat_share", most=0.5),
)
RULES = (
    Rule("mean_word_length", least=2, most=20),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.02),
    Rule("dup_line_share", most=0.5),
)


def _repeat_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur more than once.

    Windows are sorted by hash, so that equal ones stand side by side, and
    the places of repeated ones sorted again; each adds the words up to the
    next place, three at most.
    """
    keyed = F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"),
                              i.alias("i")))
    repeated = let(F.sort_array(keyed), lambda s: F.transform(
        F.filter(s, lambda x, i: (x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h)),
        lambda x: x.i))
    return let(F.sort_array(repeated), lambda places: F.aggregate(
        F.transform(places, lambda p, i: F.least(
            F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
        F.lit(0), lambda a, b: a + b))


def measures(text: Column) -> Column:
    """The counts that the rules' shares are made of, as a struct of longs."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words")))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.length(F.regexp_replace(body, "[^#*$%&|<>]+", "")).cast("long")
    unlisted = F.when(F.octet_length(body) == F.length(body), F.lit(0)).otherwise(
        F.length(F.regexp_replace(body, _NOT_UNLISTED, ""))).cast("long")
    return F.struct(counts.alias("words"), line_counts.alias("lines"), symbols.alias("n_symbols"),
                    unlisted.alias("n_unlisted_letters"))


def compiled(rules: tuple[Rule, ...], found: Column) -> Column:
    """One boolean expression that is true where every rule holds."""
    w, lines = found.words, found.lines
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    values = {
        "n_words": w.n_words,
        "repeat_share": share(w.n_repeat_words, w.n_words),
        "mean_word_length": share(w.word_chars, w.n_words),
        "symbols_per_word": share(found.n_symbols, w.n_words),
        # Unknown, and so no reason to drop a text, where most of it is in scripts without a list.
        "stop_word_share": F.when(2 * found.n_unlisted_letters <= w.word_chars,
                                  share(w.n_stop_words, w.n_words)),
        "dup_line_share": share(lines.n_dup_lines, lines.n_lines),
    }
    verdict = F.lit(True)
    for rule in rules:
        value = values[rule.measure]
        if rule.least is not None:
            verdict = verdict & F.coalesce(value >= rule.least, F.lit(True))
        if rule.most is not None:
            verdict = verdict & F.coalesce(value <= rule.most, F.lit(True))
    return verdict


def with_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                 base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Add ``quality``: the measures, ``base_failed`` and ``kept`` of each document.

    ``kept`` is true where all rules of both tables hold.  Null and empty texts
    have no words and fail the length rule; repeated rows get equal verdicts.
    A ``quality`` column of the input is replaced.
    """
    found = docs.withColumn("quality", measures(F.col(text)))
    passed = compiled(base, F.col("quality"))
    return found.withColumn("quality", F.struct(
        "quality.*", (~passed).alias("base_failed"),
        (passed & compiled(rules, F.col("quality"))).alias("kept")))
