"""Each operator on small documents against a brute-force version, with odd and empty tables."""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from tillroll.llm import near_duplicates
from tillroll.llm.components import components
from tillroll.llm.decontamination import with_benchmark_matches
from tillroll.llm.lm_scoring import score_documents
from tillroll.llm.mixing import mixed_documents, plan_mix
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.queries import language_model_scores
from tillroll.llm.token_files import document_tokens, read_token_files, write_token_files
from tillroll.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def least_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def variants(n, seed=3):
    """Made-up texts that differ from one another by a few words each."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(60)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.randint(3, 60))] for _ in range(12)]
    for k in range(n):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        yield k, " ".join(words)


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(k, k + 1) for k in range(60)] + [(200, 200 + k) for k in range(1, 30)] + [(301, 300), (303, 300), (302, 303), (302, 303)]
    found = components(spark.createDataFrame([*links, (None, 1), (400, 400)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == least_reachable({n for link in links for n in link}, links)


def sets_and_groups(rows):
    """The shingle set of each text, and the smallest id that links lead to, by comparing all pairs."""
    sets = {}
    for k, text, *_ in rows:
        words = words_of(text)
        sets[k] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return sets, least_reachable(sets, links)


def test_near_duplicates_match_all_pairs(docs_of, odd_rows):
    rows = [*variants(250), *odd_rows]
    sets, least = sets_and_groups(rows)
    found = near_duplicate_groups(docs_of(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), least[k]) for k in sets}
    assert len(found) == len(rows)


def test_a_crowd_of_near_copies_is_grouped_without_listing_its_pairs(docs_of, monkeypatch):
    # Made-up copies of two texts, which share a passage; copies with five changed words or more link to few others or to none.
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(50)]
    rows = []
    for k in range(900):
        words = passage + [f"{'ab'[k % 2]}{i}" for i in range(100)]
        for place in rng.sample(range(150), rng.randint(1, 7)):
            words[place] = f"new{rng.randrange(40)}"
        rows.append((k, " ".join(words)))
    sets, least = sets_and_groups(rows)
    assert len(set(least.values())) > 100

    compared = []
    verified = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, *more: compared.append(pairs.count()) or verified(pairs, *more))
    found = near_duplicate_groups(docs_of(rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == least
    # The first comparison is that with hubs.
    assert sum(compared[1:]) < 5 * len(rows)


def test_a_chain_of_near_duplicates_is_one_group(docs_of):
    # Each text moves on by 7 of 60 words: only neighbours are similar enough, so losing any link would split the group.
    found = near_duplicate_groups(docs_of([(k, " ".join(f"w{i}" for i in range(7 * k, 7 * k + 60))) for k in range(200)])).collect()
    assert len(found) == 200 and {r.component_id for r in found} == {0}


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_scores_match_their_definition(docs_of, odd_rows, order):
    rows = [*variants(60), *odd_rows]
    texts = {k: words_of(text) for k, text, *_ in rows}
    counts = Counter(tuple(w[i : i + n]) for w in texts.values() for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(map(len, texts.values()))

    def score(context, word):
        if not context:
            return counts[word,] / total
        own = counts[*context, word]
        return own / counts[context] if own >= 2 else 0.4 * score(context[1:], word)

    for r in score_documents(docs_of(rows), order=order).collect():
        words = texts[r.doc_id]
        assert r.n_words == len(words)
        assert r.log_score == pytest.approx(sum(math.log(score(tuple(words[max(0, i - order + 1) : i]), w)) for i, w in enumerate(words)), abs=1e-6)


def test_benchmark_items_are_found_whole_and_nearly_whole(spark, docs_of, odd_rows):
    rng = random.Random(1)
    item = [f"q{k}" for k in range(40)]
    filler = [f"f{rng.randrange(10**6)}" for _ in range(5000)]
    changed = item[:20] + ["other"] + item[21:]
    rows = [(1, " ".join(filler[:3000] + item + filler[3000:])), (2, " ".join(filler)), (3, " ".join(w.upper() + "," for w in changed)),
            (4, " ".join(item[:25])), *odd_rows]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: {m.item_id: m.containment for m in r.matches} for r in with_benchmark_matches(docs_of(rows), benchmark).collect()}
    assert {k for k, v in found.items() if v} == {1, 3}
    assert found[1] == {7: 1.0} and found[3] == {7: pytest.approx(31 / 36)}
    none = with_benchmark_matches(docs_of(rows), benchmark.limit(0))
    assert none.where(F.size("matches") > 0).count() == 0


def test_short_items_and_scripts_without_spaces_are_found(spark, docs_of):
    rows = [(1, "They said: Too  short, again"), (2, "too long and short"), (3, "前言。今天天气很好，我们去公园散步吧。后记"), (4, "今天天气不好"),
            (5, "ก่อนวันนี้อากาศดีมากหลัง"), (6, "one “curly” quote"), (7, None)]
    benchmark = spark.createDataFrame([(1, "too short"), (2, "今天天气很好我们去公园散步吧"), (3, "วันนี้อากาศดีมาก"), (4, "curly quote"), (5, "公园"), (6, "?!")], "item_id long, text string")
    found = with_benchmark_matches(docs_of(rows), benchmark).collect()
    assert {r.doc_id: {m.item_id: m.containment for m in r.matches} for r in found} == {1: {1: 1.0}, 2: {}, 3: {2: 1.0, 5: 1.0}, 4: {}, 5: {3: 1.0}, 6: {4: 1.0}, 7: {}}


def test_mix_stops_only_when_no_document_fits(docs_of):
    rng = random.Random(5)
    rows = [(k, "word " * int(10 ** rng.uniform(0, 3.3)), f"s{k % 12}") for k in range(120)]
    found = plan_mix(docs_of(rows)).report().collect()
    sources = {k: f"s{k % 12}" for k, *_ in rows}
    for source in set(sources.values()):
        own = [r for r in found if sources[r.doc_id] == source]
        left = own[0].target - sum(r.taken for r in own)
        assert left >= 0
        assert all(r.size > left for r in own if r.copies <= own[0].target // own[0].source_size)


def test_mix_meets_targets_without_taking_a_document_more_than_twice(docs_of, odd_rows):
    rng = random.Random(2)
    rows = [(k, "word " * rng.randint(1, 80), f"s{k % 5}") for k in range(400)] + odd_rows
    docs = docs_of(rows)
    mix = plan_mix(docs)
    found = {r.doc_id: r for r in mix.report().collect()}
    sizes, sources = {r[0]: len(words_of(r[1])) for r in rows}, {r[0]: r[2] for r in rows}
    totals = Counter()
    for k, size in sizes.items():
        totals[sources[k]] += size
    names = sorted((s for s in totals if s is not None)) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = 1.5 * sum(totals.values()) - sum(2 * totals[s] for s in full)
        level = left / sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and level * weight[s] > 2 * totals[s]}
        if not over:
            break
        full |= over
    target = {s: 2 * totals[s] if s in full else level * weight[s] for s in names}
    taken = Counter()
    for k, r in found.items():
        assert (r.size, r.source_size, r.target) == (sizes[k], totals[sources[k]], pytest.approx(target[sources[k]]))
        assert r.taken <= 2 * r.size
        taken[sources[k]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 5 for s in names if s == "s0" or totals[s] == 0 or s in full or s.startswith("s"))
    mixed = mixed_documents(docs, mix)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: r.copies for k, r in found.items() if r.copies})
    assert {r.doc_id: r.taken for r in plan_mix(docs).report().collect()} == {k: r.taken for k, r in found.items()}


def test_token_files_hold_the_tokenizers_ids(spark, docs_of, odd_rows):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(5, "It's an OLD house, isn't it? 12.5% <|endoftext|> <|ENDOFTEXT|>"), (3, "ÉTÉ été naïve\xa0x ½ _a_ don't!!"), (4, "ΟΔΟΣ ΛΟΓΟΣ, Σ ΣΑΣ! E\u0301TE\u0301 İZMİR"), *variants(40, 9)][:40] + odd_rows
    rows = [(k, text) for k, (_, text, *_) in enumerate(rows)]
    path = new_work_dir(spark, "test-tokens")
    write_token_files(docs_of(rows), path, tokenizer, 2)
    found = sorted(document_tokens(read_token_files(spark, path)).collect())
    plain, start = Tokenizer.from_file(tokenizer), 0
    assert [r.doc_id for r in found] == [k for k, _ in rows]
    for r, (_, text) in zip(found, rows):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_registered_language_model_counts_trigrams(spark, docs_of, tmp_path):
    docs = docs_of(variants(40))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found, expected = ({r.doc_id: r.log_score for r in x.collect()} for x in (language_model_scores(spark, str(tmp_path)), score_documents(docs, order=3)))
    assert found == pytest.approx(expected)


def test_one_row_of_each_document_survives_near_duplicates(docs_of):
    text = " ".join(f"w{k}" for k in range(30))
    docs = docs_of([(1, text), (1, text), (2, text), (3, "something else"), (None, "no id"), (None, "no id either")])
    assert sorted((r.doc_id or 0, r.text) for r in drop_near_duplicates(docs.sparkSession, docs, "").collect()) == [
        (0, "no id"), (0, "no id either"), (1, text), (3, "something else")]


def test_empty_tables_give_empty_results(spark, docs_of):
    none = docs_of([(1, "a")]).limit(0)
    path = new_work_dir(spark, "test-tokens")
    write_token_files(none, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    mix = plan_mix(none)
    for found in (near_duplicate_groups(none), score_documents(none), mix.report(), mixed_documents(none, mix), document_tokens(read_token_files(spark, path))):
        assert found.count() == 0
