"""Quality measures against a plain count, and toxicity against held-out texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from rulefleet.llm.quality import with_quality
from rulefleet.llm.toxicity import fit, toxicity, train
from tests.llm.tables import ODD_TEXTS, documents, odd_documents


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_match_a_plain_count(spark):
    rnd = random.Random(2)
    texts = [t or "" for t in ODD_TEXTS] + [
        "".join(rnd.choice(["a ", "b ", "cé ", "\n", "# ", "|", "\t", "a b c "])
                for _ in range(rnd.randint(0, 60))) for _ in range(400)]
    rows = with_quality(documents(spark, texts)).select("doc_id", "quality.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.words.n_words, r.words.word_chars, r.n_symbols, r.lines.n_dup_lines,
               r.words.n_repeat_words)
        assert got == _measures(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (got[0] < 50 or 2 * got[4] > got[0])
        assert not (r.base_failed and r.kept)


def test_clean_texts_in_many_languages_are_kept(spark):
    # Made-up sentences for the test, repeated with numbered words in between.
    clean = ["Мы пошли в лес и долго искали грибы, но не нашли",
             "Το παιδί πήγε στο σχολείο και είδε τον φίλο του",
             "ذهب الولد إلى المدرسة في الصباح مع صديقه",
             "लड़का सुबह स्कूल में गया और उसने किताब को पढ़ा",
             "소년은 아침에 학교에 가서 친구를 만나고 책을 읽었다",
             "Chłopiec poszedł do szkoły i nie wrócił na obiad"]
    fill = lambda text: " ".join(f"{word} {text.split()[-1]}{n}" if n % 2 else word
                                 for n, word in enumerate(text.split() * 12))
    junk = ["keyword", "товар", "λέξη"]
    texts = [fill(t) for t in clean] + [" ".join(f"{t}{n}" for n in range(90)) for t in junk]
    rows = with_quality(documents(spark, texts)).select("doc_id", "quality.*").collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(len(clean)))


def test_quality_is_one_projection(spark, capsys):
    with_quality(documents(spark, ["a"])).select("quality.kept").explain("formatted")
    plan = capsys.readouterr().out
    assert not any(step in plan for step in ("EvalPython", "InArrow", "InPandas", "Join", "Aggregate"))


def test_quality_keeps_columns_and_odd_rows(spark):
    docs = odd_documents(spark)
    rows = with_quality(docs)
    assert rows.columns == [*docs.columns, "quality"] and rows.count() == docs.count()
    assert rows.filter("quality.kept").count() == 0


def _marked(rnd, toxic):
    """A made-up text; toxic ones hold made-up words with a stem of their own."""
    words = [rnd.choice("alpha beta gamma delta word tree stone".split()) + rnd.choice("abcdef")
             for _ in range(60)]
    if toxic:
        words[rnd.randrange(60)] = "zorg" + rnd.choice("abcdefgh")
    return " ".join(words)


def test_toxicity_learns_unknown_words(spark):
    rnd = random.Random(4)
    marks = [n % 8 == 0 for n in range(1200)]
    docs = documents(spark, [_marked(rnd, m) for m in marks])
    labels = spark.createDataFrame([(n, int(m)) for n, m in enumerate(marks) if n < 800],
                                   "doc_id long, toxic int")
    scored = docs.select("doc_id", toxicity(F.col("text"), train(docs, labels)).alias("p"))
    held_out = scored.filter("doc_id >= 800").collect()
    assert all((r.p >= 0.5) == marks[r.doc_id] for r in held_out)


def test_toxicity_without_labels_uses_lexicons(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int")
    model = train(docs, labels)
    assert model == fit([], model_labels := labels.toPandas().toxic.to_numpy()[:0]) and not len(model_labels)
    rows = docs.select(toxicity(F.col("text"), model).alias("p")).collect()
    assert all(0 <= r.p < 0.5 for r in rows)
    insult = documents(spark, ["you stupid idiot"]).select(toxicity(F.col("text"), model).alias("p"))
    assert insult.first().p > 0.5
