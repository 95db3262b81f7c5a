"""Properties over generated input: cleaning is idempotent, a search
predicate and its negation split the rows, and per-key reductions do not
depend on how rows are partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postlake.functions import search as S
from postlake.functions.text import clean_text, strip_ws
from postlake.operators.pages import latest_in_page

ALPHABET = st.sampled_from(list("ab AIR air,\t\r\n!@#_-") + ["　", " ", "マ", "ス", "ク", "é"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=30)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(texts=TEXTS)
def test_cleaning_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(clean_text("t").alias("c"), strip_ws("t").alias("s"))
    twice = once.select(clean_text("c").alias("c2"), strip_ws("s").alias("s2"), "c", "s")
    for r in twice.collect():
        assert r.c == r.c2 and r.s == r.s2


@SETTINGS
@given(texts=TEXTS, term=st.sampled_from(["air", "a", "マスク", "air a", "b_"]))
def test_predicate_and_negation_split_rows(spark, texts, term):
    df = spark.createDataFrame([(t, "ja" if i % 2 else None) for i, t in enumerate(texts)], "text string, lang string")
    expr = S.Word(term) if " " not in term else S.Phrase(term)
    expr = expr | S.Lang("ja") if len(texts) % 2 else expr
    yes = df.filter(expr.to_column()).count()
    no = df.filter((~expr).to_column()).count()
    assert yes + no == len(texts)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 5), st.sampled_from(["x", "y", "z"]),
                               st.text(ALPHABET, max_size=5)), min_size=1, max_size=40))
def test_latest_in_page_ignores_partitioning(spark, rows):
    # Identical (page_id, pos) rows are copies, as stored archives promise.
    by_key = {}
    for page, pos, pid, text in rows:
        by_key.setdefault((page, pos), (page, pos, pid, text))
    data = list(by_key.values()) + list(by_key.values())[:3]
    df = spark.createDataFrame(data, "page_id long, pos int, id string, text string")
    a = sorted(map(tuple, latest_in_page(df.repartition(1)).collect()))
    b = sorted(map(tuple, latest_in_page(df.repartition(7, "pos")).collect()))
    assert a == b
    best = {}
    for page, pos, pid, text in by_key.values():
        if (page, pid) not in best or pos > best[(page, pid)][1]:
            best[(page, pid)] = (page, pos, pid, text)
    assert a == sorted(best.values())
