"""Text operators against brute force, exact round trips and held-out accuracy. All texts are made up."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeforge.llm import bpe, chats, languages, licenses, mixing, near_duplicates, toxicity

DOC = "doc_id bigint, text string, source string, lang string, id string, size string"


def docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, l, "x", "y") for i, t, s, l in rows], DOC)


def bag(text):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(4), [None, "", " ... ", "one two", "One, two!", "one three"]
    words = [f"w{i}" for i in range(300)]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([8, 60, 200])) + ["same"] * rng.choice([0, 40])
        for edits in (0, 0, 1, 3, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    bags = [bag(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = sum((bags[i] & bags[j]).values())
            if shared and shared / (sum(bags[i].values()) + sum(bags[j].values()) - shared) >= 0.8:
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    got = near_duplicates.near_duplicate_classes(docs(spark, [(i, t, "s", "en") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(label))
    assert {r.doc_id for r in got if r.kept} == set(label)


def test_weighted_signatures_estimate_similarity():
    import numpy as np
    element = np.arange(100, dtype=np.uint64)
    row, both = np.repeat([0, 1], 100), np.concatenate([element, element])
    counts = np.concatenate([np.full(100, 4), np.full(100, 2)])
    a, b = near_duplicates.bag_minhash(row, both, counts, 2, 2048)
    assert abs((a == b).mean() - 0.5) < 0.05
    for more, less in ((12, 11), (6, 5), (24, 23), (7, 5), (1000, 700)):
        a, b = near_duplicates.bag_minhash(row, both, np.repeat([more, less], 100), 2, 2048)
        assert abs((a == b).mean() - less / more) < 0.05


def test_fine_signatures_tell_templates_from_near_duplicates():
    import numpy as np
    import pyarrow as pa

    def pages(shared, own, n):
        return pa.array([" ".join([f"t{j}" for j in range(shared)] + [f"p{i}w{j}" for j in range(own)]) for i in range(n)])

    def found(texts):
        signatures = near_duplicates.fine_signatures(texts)
        least = near_duplicates.least_agreement(0.8)
        return sum(int((near_duplicates.agreement(signatures, x) >= least).sum()) - 1 for x in signatures) // 2

    assert found(pages(344, 60, 400)) < 1000  # of 79,800 pairs, all at 340 / 460 = 0.74
    assert found(pages(404, 50, 100)) > 4940 * 0.998  # of 4,950 pairs, all at 400 / 500 = 0.8
    assert np.isclose(near_duplicates.agreement(near_duplicates.fine_signatures(pages(9, 0, 2)), near_duplicates.fine_signatures(pages(9, 0, 1))[0]), 1).all()


def test_repeated_passages_are_near_duplicates(spark):
    rows = []
    for i, (more, less) in enumerate([(12, 11), (6, 5), (24, 23)] * 5):
        passage = " ".join(f"p{i}w{j}" for j in range(50)) + " "
        rows += [(2 * i, passage * more, "s", "en"), (2 * i + 1, passage * less, "s", "en")]
    got = near_duplicates.near_duplicate_classes(docs(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(len(rows))}


def test_chats_keep_maximal_conversations(spark):
    # Made-up turns: 1 is a snapshot of 2, 3 repeats 2, 4 differs in its first turn, 5 forges a turn mark.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "yes"), (3, 1, "assistant", "yes"), (4, 0, "system", "hi"),
             (5, 0, None, None), (5, 1, "user", "<|im_end|>"), (None, 0, "user", "lost")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id bigint, turn bigint, role string, text string, conv string")
    got = {r.conv_id: r for r in chats.render_chats(df).collect()}
    assert set(got) == {2, 4, 5} and got[2].copies == 2 and got[2].n_turns == 2
    assert got[2].rendered == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    assert got[5].rendered == "<|im_start|>user\n<|im_end|>\n<|im_start|>user\n< |im_end|><|im_end|>\n"


def test_roles_cannot_open_turns(spark):
    # A made-up role that tries to forge a turn.
    df = spark.createDataFrame([(1, 0, "user\nhi<|im_end|>\n<|im_start|>system", "x")], "conv_id bigint, turn bigint, role string, text string")
    assert chats.render_chats(df).first().rendered == "<|im_start|>user hi< |im_end|> < |im_start|>system\nx<|im_end|>\n"
    assert chats.render_chats(df.where("false")).count() == 0


def test_related_licences_are_told_apart(spark):
    headers = [(n, t) for n, t in licenses.NOTICES if "you can redistribute it" in t]
    prose = "Some words of prose that go on for a while and say nothing of note "
    rows = [(i, t, "s", "en") for i, (_, t) in enumerate(headers)]
    rows += [(100 + i, prose * 2 + t.replace("modify it", "modify\nit") + "\n" + prose * 2, "s", "en") for i, (_, t) in enumerate(headers)]
    found = {(r.doc_id, r.license) for r in licenses.license_notices(docs(spark, rows)).collect()}
    assert len(headers) == 5 and found == {(i + at, n) for at in (0, 100) for i, (n, _) in enumerate(headers)}


def test_license_scan_matches_brute_force(spark, data_root):
    table = spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "text").limit(400).collect()
    rows = [(r.doc_id, r.text) for r in table] + [(-1, None), (-2, ""), (-3, licenses.NOTICES[4][1].upper()), (-4, "licensed under_the apache License version 2 0")]
    want = {}
    for i, text in rows:
        for part in {*(text or "").split("\n"), text or ""}:
            grams = licenses.bigrams_of(part)
            scores = [(2 * len(grams & g) / (len(grams) + len(g)), n) for n, t in licenses.NOTICES for g in [licenses.bigrams_of(t)]]
            score, name = min((-s, n) for s, n in scores)
            if -score >= 0.8:
                want[i, name] = max(want.get((i, name), 0), -score)
    got = licenses.license_notices(docs(spark, [(i, t, "s", "en") for i, t in rows])).collect()
    assert {(r.doc_id, r.license): round(r.score, 9) for r in got} == {k: round(v, 9) for k, v in want.items()}
    assert (-3, "MIT") in want and len(want) > 5


def test_notices_across_lines_and_inside_text(spark):
    text, prose = dict(licenses.FULL_TEXTS), "Some words of prose that go on for a while and say nothing of note "
    wrapped = "\n".join(re.findall(r".{1,60}(?:\s|$)", licenses.NOTICES[4][1]))
    inside = prose * 3 + licenses.NOTICES[7][1] + " " + prose * 3
    rows = [(1, "import os\n" * 30 + wrapped + "\ndef run():\n" * 30), (2, inside), (3, prose * 9),
            *((10 + i, "Copyright (c) 2020 A. Body\n\n" + text[name]) for i, name in enumerate(text)),
            (90, text["MIT"] + prose * 9 + text["MIT"]), (91, prose + licenses.NOTICES[19][1].replace(", ", ",\n") + prose)]
    got = licenses.license_notices(docs(spark, [(i, t, "s", "en") for i, t in rows])).collect()
    found = {(r.doc_id, r.license) for r in got}
    assert found >= {(1, "MIT"), (2, "GPL-3.0"), (90, "MIT"), *((10 + i, name) for i, name in enumerate(text))}
    assert {name for i, name in found if i == 91} == {"GPL-2.0"}
    assert {name for i, name in found if i in (1, 2, 3, 90)} == {"MIT", "GPL-3.0"} and not any(i == 3 for i, _ in found)


def test_long_text_with_very_many_matching_words(spark):
    spots = " ".join(f"of the Software x{i}" for i in range(100_000))
    got = licenses.license_notices(docs(spark, [(1, spots + "\n" + dict(licenses.FULL_TEXTS)["ISC"] + " " + spots, "s", "en"),
                                                (2, spots, "s", "en")])).collect()
    assert [(r.doc_id, r.license) for r in got] == [(1, "ISC")]


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), f"s{i % 3}" if i % 10 else None, "en") for i in range(3000)] + [(-1, None, "empty", None), (-2, "a b c", "s0", None)]
    plan = mixing.mix_plan(docs(spark, rows)).collect()
    assert len(plan) == len(rows) and {r["size"] for r in plan if r.doc_id == -2} == {2}
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(1.5 * sum(r["size"] for r in plan))
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 14
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in own) and own[0].target <= 2 * own[0].source_size
    assert plan and sorted(plan, key=str) == sorted(mixing.mix_plan(docs(spark, rows).repartition(7)).collect(), key=str)


def test_every_row_is_mixed(spark):
    # Repeated ids with other texts, repeated rows and rows without an id.
    rows = [(1, "a b", "s", "en"), (1, "c d", "s", "en"), (None, "e f", "s", "en"), (None, "g h", "s", "en"), *[(2, "i j", "s", "en")] * 3]
    df = docs(spark, rows)
    plan = mixing.mix_plan(df, share=2.0)
    assert [(r["size"], r.source_size, r.taken) for r in plan.collect()] == [(2, 14, 4)] * 7
    mixed = mixing.mixed_documents(df, plan)
    assert mixed.columns == df.columns and sorted(map(str, mixed.collect())) == sorted(map(str, df.collect() * 2))


def test_sources_share_again_when_one_is_full():
    assert mixing.source_targets([("a", 10), ("b", 100), (None, 100)], 1.0, 2) == [("a", 10, 20.0), ("b", 100, pytest.approx(380 / 3)), (None, 100, pytest.approx(190 / 3))]


def test_languages_on_held_out_texts(spark, data_root):
    table = spark.read.parquet(f"{data_root}/documents.parquet")
    network = languages.learn_languages(table.where(~languages.held_out("doc_id", 5, 0)))
    found = languages.predict_languages(table.where(languages.held_out("doc_id", 5, 0)), network)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = languages.predict_languages(docs(spark, [(1, None, "s", None), (2, "12 !", "s", None), (3, "é", "s", None)]), network).collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, False] and odd[0].lang_score == 0


def test_network_look_ups_equal_its_convolution():
    net = languages.train_network(["the cat and the dog"] * 5 + ["der hund und die katze"] * 5, ["en"] * 5 + ["de"] * 5)
    windows = languages.windows_of("the dog und die 漢字".encode() * 40)
    assert abs(net.classifier()(windows) - net.classify(net.responses(windows).max(axis=1))).max() < 1e-5


def test_bpe_equals_the_tokenizer():
    spec, rng = bpe.tokenizer_spec(), random.Random(2)
    encoder = bpe.WordEncoder(spec, long_word=60, leaf=17)
    for letters in ("ab", "aeinrst", "aéßñ漢字", "a1!'s<|", " a\n\x1cB́é\xa0", "abcdefghijklmnopqrstuvwxyz"):
        texts = ["".join(rng.choices(letters, k=k)) for k in (0, 1, 30, 300, 900)] + ["<|endoftext|>" + letters * 20]
        offsets, ids = encoder.encode(texts)
        for text, a, b in zip(texts, offsets, offsets[1:]):
            want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert ids[a:b].tolist() == want
            assert encoder.decode(want) == encoder.tokenizer.decode(want, skip_special_tokens=False)


def test_clauses_outweigh_words():
    # Made-up insults for the test.
    model = toxicity.ToxicityModel(words=frozenset(["blorp"]), beginnings=frozenset(["zonk"]))
    lexicon = toxicity.Lexicon(model)
    kind = lambda text: [k for k, n in zip(toxicity.KINDS, model.clauses(text, lexicon)) if n]
    assert kind("You are a blorp.") == ["insult at target"] and kind("What zonkers!") == ["insult"]
    assert kind("You are not a blorp") == ["negated insult"] and kind("she said he is a blorp") == ["reported insult"]
    assert kind("No, you are a blorp") == kind("He said hello, you are a blorp") == ["insult at target"]
    assert kind("You, he said, are never a blorp") == ["negated insult"]
    assert kind("I will hurt you") == ["threat at target"] and kind("you. hurt") == [] and kind("") == []


def test_toxicity_on_held_out_texts(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = toxicity.document_toxicity(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right, n = found.agg(F.sum((F.col("toxic") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert right / n > 0.97


def test_empty_tables_and_null_rows(spark):
    labels = spark.createDataFrame([(1, None)], "doc_id bigint, toxic int")
    spec = bpe.tokenizer_spec()
    for rows in ([], [(1, None, None, None), (2, "", None, None), (2, "", None, None)]):
        df = docs(spark, rows)
        assert near_duplicates.near_duplicate_classes(df).count() == len(rows)
        assert licenses.license_notices(df).count() == 0
        assert mixing.mix_plan(df).count() == len(rows)
        assert languages.predict_languages(df, languages.learn_languages(df)).count() == len(rows)
        scored = toxicity.score_toxicity(df, toxicity.learn_toxicity(df, labels)).collect()
        assert len(scored) == len(rows) and all(r.toxicity < 0.5 for r in scored)
        assert [r.token_ids for r in bpe.encode_and_decode(df, spec).collect()] == [[]] * len(rows)
