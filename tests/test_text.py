from pyspark.sql import functions as F

from topicmill.functions.text import is_blank, normalize_name, tokenize
from topicmill.operators.stopwords import clean_stop_lists, drop_stop_words


def _tokens(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r.t for r in df.select(tokenize(F.col("text")).alias("t")).collect()]


def test_tokens_follow_unicode_word_rules(spark):
    got = _tokens(spark, ["Don't e-mail a_b 42 x Größe café", "cafés m² ½x", "İSTANBUL ΟΔΟΣ", "", None])
    assert got[0] == ["don", "mail", "a_b", "42", "größe", "café"]
    assert got[1] == ["cafe", "m²", "½x"]
    assert got[2] == ["stanbul", "οδος"]
    assert got[3] == [] and got[4] == []


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["a", "the", "b", "a", "the"],)], "t array<string>")
    assert df.select(drop_stop_words(F.col("t"), ["the"]).alias("x")).first().x == ["a", "b", "a"]


def test_stop_list_cleaning_counts_raw_entries(spark):
    # made-up stop list entries with stray case and white space
    rows = [(" The", "english"), ("the", "english"), ("the", "english"), ("of\t", "english"),
            ("  ", "english"), ("the", "newsgroup_extra")]
    out = clean_stop_lists(spark.createDataFrame(rows, "term string, list_name string"))
    got = {(r.list_name, r.term): r.n_entries for r in out.collect()}
    assert got == {("english", "the"): 3, ("english", "of"): 1, ("newsgroup_extra", "the"): 1}


def test_blank_and_names(spark):
    df = spark.createDataFrame([("  \n\t ",), ("x",), (None,), ("",)], "t string")
    assert [r.b for r in df.select(is_blank(F.col("t")).alias("b")).collect()] == [True, False, True, True]
    one = spark.createDataFrame([(" REC.Bikes.Touring ",)], "n string")
    assert one.select(normalize_name(F.col("n")).alias("n")).first().n == "rec.bikes.touring"
