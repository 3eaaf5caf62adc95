import re
import textwrap

from topicmill.llm.license_lines import licence_statements
from topicmill.llm.license_texts import FULL_TEXTS, GNU_NOTICE, HEADERS, wordings

TEXTS = [
    None, "", "word", "licensed under", "Some prose. Licensed under the Apache License, Version 2.0. More prose here.",
    "LICENSED UNDER the apache-license version 2.0", "Released under the MIT License", "released under the GPL license",
    "This work is licensed under the GNU General Public License, version 2.", "the license\nof this license\nunder the license",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License!",
    "x " * 100_000 + "Released under the MIT License.", "licensed under licensed under the MIT License",
]


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


KNOWN = [(name, len(t), set(zip(t, t[1:]))) for name, t in ((name, words_of(text)) for name, text in wordings())]


def plain_statements(text, similarity):
    words, stretches = words_of(text), []
    pairs = list(zip(words, words[1:]))
    for name, size, wording in KNOWN:
        shared = len(wording.intersection(pairs))
        if 2 * shared < similarity * (shared + len(wording)):
            continue
        for i in {max(place - before, 0) for place, pair in enumerate(pairs) if pair in wording for before in range(size - 1)}:
            stretch = set(pairs[i:i + size - 1])
            dice = 2 * len(stretch & wording) / (len(stretch) + len(wording))
            if dice >= similarity:
                stretches.append((-len(stretch & wording), -dice, i, name, size))
    kept = []
    for _, dice, i, name, size in sorted(stretches):
        if all(i >= k + n or k >= i + size for k, n, *_ in kept):
            kept.append((i, size, name, round(-dice, 9)))
    return [k[2:] for k in kept]


def found(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'clash' as licence", "2 as id")
    return licence_statements(docs, **options).collect()


def test_statements_equal_a_comparison_with_every_wording(spark, small_dir):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    for similarity in (0.5, 0.8, 1.0):
        got = sorted((r.id, r.licence, round(r.dice, 9)) for r in found(spark, texts, similarity=similarity))
        assert got == sorted((i, *s) for i, t in enumerate(texts) for s in plain_statements(t, similarity))
        assert got
    assert found(spark, []) == []


def test_every_wording_is_found_when_wrapped_in_comments(spark):
    known = wordings()
    texts = ["int x;\n" + textwrap.indent(textwrap.fill(" ".join(t.split()), 50), " * ") + "\n */\nint y;" for _, t in known]
    best = {}
    for r in found(spark, texts):
        best.setdefault(r.id, []).append((r.dice, r.licence))
    assert [max(best[i])[1] for i in range(len(known))] == [name for name, _ in known]


def test_usual_variants(spark):
    variants = {
        "This project is licensed under the MIT License - see LICENSE.md.": "MIT",
        "The code is made\navailable under the\nMIT license.": "MIT",
        FULL_TEXTS["BSD-3-Clause"].replace("the copyright holder nor", "Example Works Ltd nor"): "BSD-3-Clause",
        FULL_TEXTS["MIT"].replace("AUTHORS OR COPYRIGHT HOLDERS", "AUTHORS"): "MIT",
        GNU_NOTICE.format(name="General Public License", version=3).replace("\n", "\n# "): "GPL-3.0",
        HEADERS["Apache-2.0"].replace("http", "https"): "Apache-2.0"}
    assert [(r.id, r.licence) for r in sorted(found(spark, list(variants)))] == list(enumerate(variants.values()))
    prose = ["Permission is needed to enter the garden, and this program is long.", "It was released under the moon, available under the table.",
             "Licensed under the same terms as the rest.", "He is a licensed driver under the law of the state."]
    assert found(spark, prose) == []


def test_statements_with_another_beginning(spark):
    mit, gnu = FULL_TEXTS["MIT"].split(), GNU_NOTICE.format(name="General Public License", version=3).split()
    texts = {
        " ".join(["We", "grant", *mit[3:]]): "MIT",
        " ".join(["Example", "is", *gnu[3:]]): "GPL-3.0",
        "It is available, under the terms of the MIT License.": "MIT",
        "Licenced under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0"}
    assert [(r.id, r.nth, r.licence) for r in sorted(found(spark, list(texts)))] == [(i, 0, name) for i, name in enumerate(texts.values())]


def test_neighbouring_statements_are_kept_apart(spark):
    text = "\u0130 " + FULL_TEXTS["MIT"].replace("Permission is", "We") + FULL_TEXTS["MIT"] + "\nReleased under the ISC License"
    rows = sorted(found(spark, [text]))
    assert [(r.nth, r.licence, r.dice == 1) for r in rows] == [(0, "MIT", False), (1, "MIT", True), (2, "ISC", True)]
    assert [r.statement for r in rows[1:]] == [FULL_TEXTS["MIT"].strip() + "\n", "Released under the ISC License"]


def test_the_statement_is_quoted_as_it_stands(spark):
    assert [r.statement.strip(" .\n") for r in found(spark, ["a\nLicensed under the\n# MIT  License.\nb"])] == ["Licensed under the\n# MIT  License"]


def test_only_built_in_functions_are_planned(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = licence_statements(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
