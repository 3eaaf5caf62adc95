import re
from collections import Counter

from topicmill.llm.line_quality import inspect, judged, kept_documents


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_statistics_equal_their_definitions(spark, small_dir):
    texts = [r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    texts += ["", " \n\t", "a\n\na\na \n\x0b\n\xa0\n\xa0", "é漢#$ \x85 x\x1cy", "a b c d e f g h " * 3, "x " * 9, "w " * 100_000]
    for text in texts:
        assert inspect(text.encode())[:5] == plain_statistics(text)


def words(i, n=30):
    return " ".join(f"w{i}x{k}y{chr(97 + k % 26)}{chr(97 + i % 26)}{'z' * (i % 40)}" for k in range(n))


def rows(spark):
    menu = "home  About Contact\nall rights reserved 2024\nsign up for our weekly news letter\nshare this page with friends"
    site = [(i, f"{menu}\n{words(i)}", "site") for i in range(60)]
    thin = [(100 + i, f"{menu}\n{'q' * i}p", "site") for i in range(1, 8)]
    copies = [(200 + i, "one page\n" + words(999), "site") for i in range(60)]
    odd = [(None, None, None), (300, "", "site"), (301, words(5), None), (301, words(5), None)]
    return spark.createDataFrame(site + thin + copies + odd, "doc_id long, text string, source string")


def test_boilerplate_goes_and_depleted_documents_are_rejected_but_copies_stay(spark):
    docs = rows(spark)
    verdict = {r.id: r for r in judged(docs).collect()}
    assert all(verdict[i].kept and len(verdict[i].boilerplate) == 4 for i in range(60))
    assert all(not verdict[i].base_failed and not verdict[i].kept for i in range(101, 108))
    assert all(verdict[i].kept and not verdict[i].boilerplate for i in range(200, 260))
    assert verdict[300].base_failed and verdict[301].kept
    assert judged(docs).count() == docs.count()


def test_kept_documents_have_the_input_columns_and_no_boilerplate(spark):
    docs = rows(spark).selectExpr("*", "'clash' as kept", "1 as tag")
    got = kept_documents(docs)
    assert got.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in got.collect()]
    assert (3, words(3)) in texts and texts.count((301, words(5))) == 2
    assert len(texts) == 60 + 60 + 2
    assert kept_documents(docs.limit(0)).collect() == []


def test_lines_count_once_per_distinct_text_whatever_stands_around_them(spark):
    notices = "this site uses cookies " * 20 + "\n" + "copyright by the owners of this site " * 20 + "\nhome about contact"
    site = [(i, f"{notices}\n" + "\n".join(words(i).split(" ", 15)), "site") for i in range(30)]
    copies = [(100 + i, words(999), "site") for i in range(1000)]
    docs = spark.createDataFrame(site + copies, "doc_id long, text string, source string")
    verdict = {r.id: r for r in judged(docs).collect()}
    assert all(len(verdict[i].boilerplate) == 3 for i in range(30))
    assert not any(verdict[100 + i].boilerplate for i in range(1000))


def test_a_row_rejected_on_its_own_host_stays_rejected(spark):
    menu = words(777)
    page = f"{menu}\nshort note"
    site = [(i, f"{menu}\n{words(i)}", "site") for i in range(60)]
    docs = spark.createDataFrame([*site, (500, page, "site"), (500, page, "elsewhere")], "doc_id long, text string, source string")
    assert [(r.source, r.text) for r in kept_documents(docs).where("doc_id = 500").collect()] == [("elsewhere", page)]
