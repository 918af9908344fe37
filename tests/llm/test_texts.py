"""Quality rules, language, toxicity, secrets and near duplicates on documents that the tests make up."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from lakesmith.llm import language, near_duplicates, repetition, secrets, toxicity
from lakesmith.llm.sampling import first_by_hash
from tests.llm.conftest import prose, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            inside.update(range(i, i + 8))
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"), repeated, len(inside)


def test_repetition_measures_equal_a_plain_count(spark, odd_texts):
    rows = repetition.repetition_measures(table(spark, odd_texts)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {i: plain_measures(t or "") for i, t in odd_texts.items()}
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert {6, 9, 10} <= kept and not kept & {1, 2, 3, 4, 7, 11}
    docs = table(spark, odd_texts)
    good = repetition.keep_good_documents(docs)
    assert good.columns == docs.columns and {r["doc_id"] for r in good.collect()} == kept


def test_language_backs_off_from_words_to_n_grams(spark):
    # Two invented languages that share no syllable.
    speak = lambda parts, seed: " ".join("".join(np.random.default_rng(seed).choice(parts, (40, 3)).tolist()[i]) for i in range(40))
    one, two = ["ka", "lo", "mi", "ru"], ["sch", "ung", "eit", "fen"]
    model = language.LanguageModel([(speak(one, i), "one") for i in range(20)] + [(speak(two, i), "two") for i in range(20)] + [(None, "one"), ("x", None)])
    texts = {1: speak(one, 99), 2: speak(two, 99), 3: None, 4: " 12 ²½ !", 5: "lomikarulomika", 6: speak(two, 98) * 3000}
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict_languages(table(spark, texts), model).collect()}
    assert {i: x[0] for i, x in found.items()} == {1: "one", 2: "two", 3: "und", 4: "und", 5: "one", 6: "two"}
    assert all(0 <= x[1] <= 1 for x in found.values()) and found[3][1] == 0
    assert {r["doc_id"] for r in language.keep_known_languages(table(spark, texts), model).collect()} == {1, 2, 5, 6}


def test_toxicity_finds_inflected_insults_it_has_not_seen(spark):
    # "grobi" is the beginning of every invented insult here.
    texts, labels = [], []
    for i in range(600):
        words = prose(i, 30)
        if i % 5 == 0:
            words[i % 30] = "grobi" + "".join(prose(1000 + i, 1))
        texts.append(" ".join(words))
        labels.append(int(i % 5 == 0))
    model = toxicity.ToxicityModel().fit(pa.array(texts), np.array(labels))
    fresh = {i: " ".join([*prose(5000 + i, 40), "Grobizzer." if i % 2 else "", *prose(7000 + i, 9)]) for i in range(60)}
    rows = toxicity.score_toxicity(table(spark, fresh | {100: None, 101: ""}), model).collect()
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in rows if r["doc_id"] < 100]) > 0.95
    assert {r["predicted"] for r in rows if r["doc_id"] >= 100} == {0}


def test_secrets_are_found_masked_and_not_repeated(spark):
    # All keys below are made up for this test.
    random = np.random.default_rng(1)
    key = lambda n=40: "".join(random.choice(list("0123456789abcdef"), n))
    texts = {i: " ".join([*prose(i, 40), f'token = "{key()}"', "x".join(prose(i + 500, 9)), *prose(i + 900, 5)]) for i in range(80)}
    texts |= {100: None, 101: "", 102: " ".join(prose(7, 400)), 103: "see https://example.org/" + "path/to/page" * 3}
    docs = table(spark, texts)
    model = secrets.fit_secret_model(docs)
    found = secrets.find_secrets(docs, model).collect()
    assert {r["doc_id"] for r in found} == set(range(80)) and len(found) == 80
    assert all(texts[r["doc_id"]][r["start"]:r["start"] + r["length"]].isalnum() for r in found)
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs, model).collect()}
    assert masked.keys() == texts.keys() and masked[102] == texts[102] and masked[100] is None
    assert all('token = "[SECRET]"' in masked[i] for i in range(80))


def test_assigned_passwords_are_secrets_at_any_length(spark):
    # All passwords below are made up for this test.
    assigned = {
        'password = "Sommer2024!" # old': "Sommer2024!", "login with password=ab!c today": "ab!c", "pwd: 'x.Y$z@1'": "x.Y$z@1",
        '{"passwd": "a1b2.c3d4$e5f6@g7h8!i9", "n": 1}': "a1b2.c3d4$e5f6@g7h8!i9", "db_password=hunter2, and": "hunter2",
        'password: "correct horse battery staple"': "correct horse battery staple", "https://example.org/?token=a!b1&user=bob": "a!b1",
        "The password: it is required": None, "token=${TOKEN}": None, 'password = os.environ["PW"]': None, "f(token: str, n: int)": None,
    }
    texts = dict(enumerate(assigned))
    docs = table(spark, texts)
    model = secrets.fit_secret_model(docs)
    found = {r["doc_id"]: texts[r["doc_id"]][r["start"]:r["start"] + r["length"]] for r in secrets.find_secrets(docs, model).collect()}
    assert found == {i: value for i, value in enumerate(assigned.values()) if value}
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs, model).collect()}
    assert masked == {i: text.replace(value, "[SECRET]") if value else text for i, (text, value) in enumerate(assigned.items())}


def test_near_duplicates_equal_brute_force_components(spark):
    # Chains of copies, each edited a little further, beside unrelated texts that share a passage.
    passage, texts, words = prose(1, 60), {}, prose(2, 200)
    random = np.random.default_rng(2)
    for i in range(120):
        if i % 12 == 0:
            words = prose(100 + i, 120 + i)
        words = list(words)
        words[random.integers(len(words))] = f"edit{i}"
        texts[i] = " ".join(words)
    texts |= {200 + i: " ".join(passage + prose(300 + i, 60)) for i in range(100)}
    texts |= {400: None, 401: "", 402: texts[3], 403: "two words", 404: "two words", 405: "other words"}
    # Short texts and their copies with one more word at an end.
    for i in range(40):
        words = prose(5000 + i, 9 + i % 2)
        texts |= {500 + 2 * i: " ".join(words), 501 + 2 * i: " ".join(words[1:] if i % 4 < 2 else words[:-1])}

    shingles = {i: [tuple((t or "").split()[j:j + 5]) for j in range(max(1, len((t or "").split()) - 4))] for i, t in texts.items()}
    label = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            a, b = set(shingles[i]), set(shingles[j])
            if i < j and label[i] != label[j] and len(a & b) >= 0.8 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(table(spark, texts)).collect()}
    assert got == label
    assert near_duplicates.keep_one_of_each(table(spark, texts)).count() == len({*label.values()})
    assert near_duplicates.duplicate_classes(table(spark, {})).count() == 0


def test_alignment_needs_the_same_order():
    a = np.arange(100, dtype=np.uint32)
    assert near_duplicates.aligned_similarity(a, a) == 1
    assert near_duplicates.aligned_similarity(a, a[5:]) == 0.95
    assert near_duplicates.aligned_similarity(a, np.roll(a, 50)) == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRED_GROUP", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    test_near_duplicates_equal_brute_force_components(spark)


def test_a_corpus_without_labelled_languages_is_undetermined_and_kept(spark):
    unlabelled = table(spark, {1: "ein kleiner Text", 2: None, 3: ""})
    for training in (unlabelled, table(spark, {})):
        model = language.fit_language_model(training)
        assert {tuple(r) for r in language.predict_languages(unlabelled, model).collect()} == {(i, "und", 0.0) for i in (1, 2, 3)}
        assert language.keep_known_languages(unlabelled, model).count() == 3
        assert language.predict_languages(table(spark, {}), model).count() == 0


def test_a_sample_holds_the_lowest_hashes_of_a_table(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    every = first_by_hash(ids, "doc_id", 30_000).orderBy("_order").collect()
    assert len(every) == 20_000
    assert sorted(first_by_hash(ids, "doc_id", 500).collect(), key=lambda r: r["_order"]) == every[:500]
    assert first_by_hash(ids.limit(0), "doc_id", 5).count() == 0


def test_toxicity_logits_equal_a_plain_convolution():
    texts = pa.array(["one two three four five", "", "word", "Ünder the bridge, the end"])
    model = toxicity.ToxicityModel(3)
    model.embeddings[:-1] += np.random.default_rng(1).normal(0, 1, model.embeddings[:-1].shape).astype(np.float32)
    features = toxicity.Features(texts)
    for i, logit in enumerate(model.logits(features)):
        n, first = features.n_words[i], features.starts[i]
        vectors = [sum(model.embeddings[row].astype(float) for row in rows) for rows in features.rows[first:first + n]]
        vectors += [np.zeros(toxicity.DIMENSIONS)] * (max(toxicity.WIDTHS) - 1)
        pooled = [max([0.0, *(sum(vectors[at + k] @ weights[k][:, f] for k in range(len(weights))) + bias[f] for at in range(n))])
                  for weights, bias in zip(model.filters, model.biases, strict=True) for f in range(toxicity.FILTERS)]
        assert abs(logit - (model.offset + np.array(pooled) @ model.output * (n > 0))) < 1e-3


def test_every_language_has_its_own_toxicity_threshold():
    # Made-up texts; an insult is milder in one language than in the other.
    r, texts, toxic = np.random.default_rng(2), [], []
    for i in range(1200):
        function_words = list(toxicity.FUNCTION_WORDS.values())[i % 4].split()
        insult = ["blargo", "snurf"][: r.integers(1, 3)] if i % 7 == 0 else ["snurf"] * int(i % 40 == 1)
        texts.append(" ".join([*r.choice(function_words, 6), *prose(i, 5), *insult]))
        toxic.append(int(i % 7 == 0))
    model = toxicity.ToxicityModel().fit(pa.array(texts), np.array(toxic))
    assert len(set(model.thresholds[:4].tolist())) == 4
    found = model.score(pa.array(texts))["predicted"]
    assert (found == np.array(toxic)).mean() > 0.97
    nothing = toxicity.ToxicityModel().fit(pa.array([], pa.string()), np.zeros(0, np.int64))
    assert nothing.score(pa.array(["", "plain words"]))["predicted"].tolist() == [0, 0]
