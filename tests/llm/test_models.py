"""Trained operators by their accuracy on held-out rows, and page texts by hand-written pages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import decision_list, html_templates, quality_votes, secret_forest, toxicity
from tillroll.llm.labelled import in_fold


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return [spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels")]


def accuracy(scored, labels, label, cut, kept):
    rows = scored.join(labels.where(kept), "doc_id").select("score", label).toPandas()
    return {k: float(((rows["score"] >= cut) == k)[rows[label] == k].mean()) for k in (0, 1)}


def test_quality_votes_on_held_out_documents(tables):
    documents, labels = tables
    held = in_fold(F.col("doc_id"), 4, 2)
    model = quality_votes.fit_quality_votes(documents, labels.where(~held))
    found = accuracy(quality_votes.score_quality(documents, model), labels, "quality", 0.7, held)
    assert min(found.values()) > 0.95


def test_toxicity_on_held_out_documents(tables):
    documents, labels = tables
    held = in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.fit_toxicity(documents, labels.where(~held))
    found = accuracy(toxicity.score_toxicity(documents, model, "score"), labels, "toxic", 0.5, held)
    assert found[0] > 0.98 and found[1] > 0.8


def test_quality_rules_keep_good_documents(tables):
    documents, labels = tables
    rules = decision_list.fit_quality_rules(documents, labels)
    judged = decision_list.apply_quality_rules(documents, rules).join(labels, "doc_id").where("not base_failed").toPandas()
    assert (judged["kept"] == judged["quality"].astype(bool)).mean() > 0.97


def test_rules_find_a_planted_conjunction():
    rng = np.random.default_rng(4)
    table = {"a": rng.random(3000), "b": rng.random(3000)}
    bad = (table["a"] > 0.6) & (table["b"] <= 0.3)
    rules = decision_list.learn_rules(table, bad)
    found = np.logical_or.reduce([decision_list._covered(r, table) for r in rules])
    assert (found == bad).mean() > 0.99
    assert decision_list.learn_rules(table, np.zeros(3000, bool)) == []


def test_models_without_labels_or_documents(spark, docs_of, odd_rows):
    documents, labels = docs_of(odd_rows), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    votes = quality_votes.score_quality(documents, quality_votes.fit_quality_votes(documents, labels))
    assert {r.score for r in votes.collect()} == {0.5} and votes.columns == documents.columns
    toxic = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels))
    assert toxic.where("toxicity between 0 and 1").count() == len(odd_rows)
    assert decision_list.fit_quality_rules(documents, labels) == []
    assert secret_forest.scan_secrets(documents).count() == 0


def test_secrets_are_told_from_addresses_and_numbers(docs_of):
    # The keys, passwords and addresses are made up for this test.
    rows = []
    for k in range(60):
        rows += [(4 * k, f'the old token = "{k:08x}9b0c1d2e3f{k:06x}a7" was here'), (4 * k + 1, f"write to someone.{k}@mail.example.com about it"),
                 (4 * k + 2, f"card 4000{k:012d} was used"), (4 * k + 3, "no findings, only words")]
    found = secret_forest.scan_secrets(docs_of(rows)).collect()
    assert {r.doc_id for r in found} == {k for k, _ in rows if k % 4 != 3}
    assert all(r.secret == (r.doc_id % 4 == 0) for r in found)


def test_values_of_credential_names_are_candidates_whatever_they_look_like(docs_of):
    # The passwords and keys are made up for this test.
    values = {1: ("password = {}", "hunter2"), 2: ("DB_PASSWORD='{}'", "p4 ss!#$"), 3: ('{{"api_key": "{}"}}', "abcdefghijklmnopqrst"), 4: ("see (pwd: {}), then", "T!g3r#"),
              5: ("https://example.com/?token={}&page=2", "abcdef"), 6: ("secret => {}.", "P@ss.w0rd$"), 7: ("auth = `{}`", "é中")}
    rows = [(k, form.format(value)) for k, (form, value) in values.items()] + [(8, "the password was changed = often")]
    found = secret_forest.secret_candidates(docs_of(rows)).collect()
    assert {r.doc_id: r.value for r in found} == {k: value for k, (_, value) in values.items()} and len(found) == len(values)


PAGE = ("<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href='/'>Home {n}</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<div><h1>Story &amp; title {n}</h1><p>First <b>bold</b>\n text {n}.<p>Second&nbsp;block {n}<br>goes on</p></div><div>Read our terms</div><!-- x -->"
        "<form>Name</form><footer>&copy; site</footer><script>if (a < b) {{}}</script></body>")


def test_pages_lose_what_their_site_repeats(spark):
    rows = [(n, f"https://Site.example.com:80/{n}", PAGE.format(n=n)) for n in range(12)]
    rows += [(100, None, None), (101, "x", ""), (102, "http://other.example.com/", "<p>Cut off &lt; here <b"), (103, "http://other.example.com/", "a < b and <i>c</i>"),
             (104, "http://other.example.com/", "<article><header><h2>Head</h2></header>In</article><p>Out")]
    found = {r.page_id: r for r in html_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for n in range(12):
        assert found[n].text == f"Story & title {n}\nFirst bold text {n}.\nSecond block {n} goes on"
        assert found[n].n_chars == len(found[n].text)
    assert [found[k].text for k in range(100, 105)] == ["", "", "Cut off < here", "a < b and c", "Head\nIn"]


def test_copies_of_a_page_keep_their_article(spark):
    rows = [(n, f"https://site.example.com/{n}", PAGE.format(n=n if n < 12 else 0)) for n in range(150)]
    found = html_templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 150
    for r in found:
        n = r.page_id if r.page_id < 12 else 0
        assert r.text == f"Story & title {n}\nFirst bold text {n}.\nSecond block {n} goes on"
