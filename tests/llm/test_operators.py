"""The corpus operators against plain restatements, on rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash

import corpus_pipeline
from examlens.llm import embeddings, exact_dedup, language_id, mixing, packing, quality, simhash, substring_dedup, token_counts, toxicity
from examlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, kept string, key int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun") for b in ("ra", "ne", "dil", "vo", "x")]


def texts():
    rng = random.Random(3)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(60)]
    passage = " ".join(rng.choices(WORDS, k=30))
    made = base + base[:8] + [b + "\n" + passage for b in base[8:20]] + [b + " end" for b in base[20:30]]
    return made + [None, "", " \t\n", "x", "É ñ ß 日本", "word " * 3000, "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 9 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(docs, no_docs):
    found = by_id(exact_dedup.group_copies(docs))
    groups = {}
    for i, t in enumerate(texts()):
        groups.setdefault(t or "", []).append(i)
    assert len(found) == len(texts())
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.drop_copies(docs).count() == len(groups)
    assert exact_dedup.group_copies(no_docs).count() == 0


def plain_fingerprint(text):
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words_of(text)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_search(nodes, linked):
    seen = {}
    for start in sorted(nodes):
        stack = [start] if start not in seen else []
        while stack:
            node = stack.pop()
            if node not in seen:
                seen[node] = start
                stack += [other for other in nodes if other not in seen and linked(node, other)]
    return seen


def test_simhash_groups(docs, no_docs):
    found = by_id(simhash.near_duplicates(docs))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts())}
    expected = groups_by_search(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_close_fingerprints_are_connected(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(8):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                p ^= 1 << bit
            prints.add(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 4 for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = groups_by_search(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
    assert {p: found.get(p, p) for p in signed} == expected


def test_repeated_passages(docs, no_docs):
    found = by_id(substring_dedup.remove_repeats(docs))
    words, first = {i: words_of(t) for i, t in enumerate(texts())}, {}
    for i, own in words.items():
        for at in range(len(own) - 12):
            first.setdefault(tuple(own[at : at + 13]), i)
    for i, own in words.items():
        cut = {k for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < i for k in range(at, at + 13)}
        kept = " ".join(w for k, w in enumerate(own) if k not in cut)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(own), len(cut), kept)
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_token_counts_equal_the_library(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    library = Tokenizer.from_file(path)
    found = by_id(token_counts.count_tokens(docs, path))
    for i, t in enumerate(texts()):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((t or "").encode()), n, n > 1024)
    odd = ["  a  b", "<|endoftext|>x <|endoftext|>", "we'll\n\n go 12²", "aaaaaaa"]
    assert token_counts.TokenCounter(path).count(odd) == [len(e.ids) for e in library.encode_batch(odd, add_special_tokens=False)]
    for text in ["a", "hello", "hello world", "é", "aaaa", " "]:
        assert token_counts.TokenCounter(path).count([text]) == [len(library.encode(text, add_special_tokens=False).ids)]
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_mix_meets_its_targets(docs, no_docs):
    rows = mixing.mix_sources(docs).collect()
    assert rows == sorted(mixing.mix_sources(docs).collect(), key=rows.index)
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows) and len(rows) == len(texts())
    for target in {r.target for r in rows}:
        own = [r for r in rows if r.target == target]
        assert abs(sum(r.taken for r in own) - target) <= 2 * mixing.BLOCK_WORDS
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


def test_apportionment_follows_the_highest_quotients():
    rng = random.Random(1)
    for _ in range(200):
        shares = [rng.choice([0, rng.random() * 100]) for _ in range(rng.randint(1, 8))]
        seats, held = rng.randint(0, 60), [0] * len(shares)
        for _ in range(seats if sum(shares) else 0):
            held[max(range(len(shares)), key=lambda i: (shares[i] / (2 * held[i] + 1), -i))] += 1
        assert mixing.apportion(shares, seats) == held


def test_packed_sequences_have_no_gaps(docs, no_docs):
    rows = sorted(packing.pack_documents(docs, with_ids=True).collect(), key=lambda r: (r.sequence_id, r.offset))
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        assert len(r.ids) == 4 * r.length
    assert max(ends.values()) <= 2048
    assert len(ends) <= -(-sum(r.length for r in rows) // 2048) + 1
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    for i, t in enumerate(texts()):
        ids = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(t or "", add_special_tokens=False).ids, 0]
    assert packing.pack_documents(no_docs).count() == 0


def test_packing_stage_returns_the_tokens(spark, docs):
    rows = corpus_pipeline.packed(spark, docs, "").collect()
    assert rows and all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)


def test_languages(spark, docs, no_docs):
    rng = random.Random(2)
    spoken = {"aa": ["kara", "lone", "midil"], "bb": ["wosh", "gupe", "zyth"]}
    rows = [(i, " ".join(rng.choices(spoken[lang], k=40)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    samples = language_id.labelled_samples(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    found = by_id(language_id.identify_languages(spark.createDataFrame(rows[40:], "doc_id long, text string, lang string"), samples))
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows[40:])
    odd = by_id(language_id.identify_languages(docs, samples))
    assert all((odd[i].lang_pred == "und") == (not re.search(r"[^\W\d_]", t or "")) for i, t in enumerate(texts()))
    assert language_id.identify_languages(no_docs, samples).count() == 0


def test_phrases_equal_a_plain_parse():
    rng = random.Random(4)
    sample, text = ("".join(rng.choices("abc ", k=n)).strip() for n in (60, 300))
    sample, text = (re.sub(" +", " ", t) for t in (sample, text))
    phrases, current = 1, ""
    for c in text:
        if current + c in sample:
            current += c
        else:
            phrases, current = phrases + 1, c
    data = np.frombuffer(text.encode(), np.uint8)
    assert language_id.CrossParser((("xx", sample),)).phrases(data, np.array([0, len(data)]))[0, 0] == phrases


def test_toxic_words_and_misspellings(spark, docs, no_docs):
    # The insults are made up for the test.
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(240):
        words, toxic = rng.choices(WORDS, k=30), i % 3 == 0
        if toxic:
            words[rng.randrange(1, 29)] = rng.choice(["grumblo", "snorfid"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert model.words == ["grumblo", "snorfid"]
    assert [toxicity.FuzzyLexicon(model.words).match(w) for w in ("grumblo", "grumbo", "grumbblo", "grunblo", "grnblo", "kara")] == [0, 1, 1, 1, None, None]
    scored = by_id(toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert all(scored[i].predicted == t for i, t in labels)
    assert toxicity.is_quoted('he said "you grumblo" loudly', 13, 20) and not toxicity.is_quoted("you grumblo", 4, 11)
    assert toxicity.drop_toxic(docs, model).count() == len(texts())
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_misspellings_equal_a_plain_edit_distance():
    def plain(a, b):
        d = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i * j}
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
                if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                    d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
        return d[len(a), len(b)]

    rng = random.Random(4)
    lexicon = ["".join(rng.choices("abc", k=n)) for n in (3, 4, 5, 6, 8, 9, 11, 12)]
    fuzzy = toxicity.FuzzyLexicon(lexicon)
    for _ in range(3000):
        word = list(rng.choice(lexicon))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word))
            word[at : at + 2] = rng.choice([word[at : at + 2][::-1], word[at : at + 1], [*word[at : at + 2], "a"], ["b"]])
        word = "".join(word)
        near = [plain(word, known) for known in lexicon if plain(word, known) <= toxicity.edits_allowed(known)]
        assert fuzzy.match(word) == min(near, default=None)


def test_copies_and_set_phrases_keep_insults_in_the_lexicon(spark):
    # The insults are made up for the test.
    rng = random.Random(9)
    rows = []
    for i in range(360):
        words = rng.choices(WORDS, k=30)
        if i % 3 == 0:
            words[rng.randrange(1, 29)] = "grumblo"
        elif i % 3 == 1:
            words[5:7] = [rng.choice(["you", "such", "what", "these", "real"]), "snorfid"]
        rows.append((i, " ".join(words), int(i % 3 < 2)))
    rows += [(1000 + i, "kara quibbet grumblo lora", 1) for i in range(300)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.train(made.select("doc_id", "text"), made.select("doc_id", "toxic")).words == ["grumblo", "snorfid"]


def test_quality_limits(spark, docs, no_docs):
    rng = random.Random(8)
    good = [(i, " ".join(rng.choices(WORDS, k=60)), "en") for i in range(100)]
    bad = [(100 + i, "".join(rng.choices("XQZ#%9!", k=200)), "en") for i in range(5)]
    made = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    found = by_id(quality.judge_quality(made, made.where("doc_id < 80")))
    assert not any(found[i].kept for i, *_ in bad)
    assert sum(found[i].kept for i, *_ in good) >= 95
    assert quality.judge_quality(docs, docs).count() == len(texts())
    assert quality.judge_quality(no_docs, no_docs).count() == 0


def test_vectors_link_above_the_threshold(spark):
    rng = np.random.default_rng(9)
    base = rng.standard_normal((40, 16))
    near = base[:20].repeat(6, axis=0) + 0.08 * rng.standard_normal((120, 16))
    vectors = np.vstack([base, near, near[:5]]).tolist()
    labels = [i % 3 if i < 40 else (i - 40) // 6 % 3 for i in range(160)] + [0] * 5
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None, 1.0], 1), (204, vectors[0], None), (205, [], 1)]
    found = by_id(embeddings.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), leaf=40), "vec_id")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(len(units), dtype=bool)
    assert all(found[i].n_links <= linked[i].sum() for i in range(165))
    assert sum(found[i].n_links for i in range(165)) >= 0.9 * linked.sum()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, *_ in odd)


def test_vectors_that_share_only_a_larger_neighbour_are_one_component(spark):
    # Neighbours are 15 degrees apart (cosine 0.97), all others too far to link.
    angles = {1: 0, 2: 30, 3: 15, 4: 60, 5: 45}
    rows = [(i, [float(np.cos(np.radians(a))), float(np.sin(np.radians(a)))], 1) for i, a in angles.items()]
    found = by_id(embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {1: (1, 1), 2: (2, 1), 3: (2, 1), 4: (1, 1), 5: (2, 1)}


def test_large_groups_of_near_copies_keep_all_links(spark):
    rng = np.random.default_rng(8)
    centre = rng.standard_normal(64)
    units = centre / np.linalg.norm(centre) + 0.033 * rng.standard_normal((20_000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = np.concatenate([(units[i : i + 1000] @ units.T >= 0.93).sum(axis=1) - 1 for i in range(0, len(units), 1000)])
    assert 0.1 < linked.mean() / len(units) < 0.9
    rows = pd.DataFrame({"vec_id": np.arange(len(units)), "embedding": list(units), "label": 1})
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas()
    assert (found.sort_values("vec_id")["n_links"].to_numpy() == linked).all()
