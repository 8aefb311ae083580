"""Corpus operators against plain-Python versions, the tokenizer libraries and exact round trips.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from threadworks.llm import chat_format, license_scan, near_duplicates, packing, personal_data, quality_rules
from threadworks.llm import sentence_pieces, sharding, token_coder, token_files, token_ids, vector_search

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [
    None, "", " ", "one", "one two  three\n\n four", "don't stop, it's 5.3", "naïve — “quoted” … 日本 語", "\r\n a\tb c",
    "<|endoftext|> x <|ENDOFTEXT|>", "a@b.c@d.e x_a@b.c_y@d.ef +1 (212) 555-0199 1.2.3.4.5 999.1.1.1", "4111 1111 1111 1111 4111-1111-1111-1112",
    "GNU General Public License, mit license MIT License CC-BY", "word " * 30000, "same line\nsame line\nother\nsame line",
]
STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def texts() -> list[tuple[int, str | None]]:
    """Odd texts, random prose, copies, and a chain of texts that each change a little more."""
    rng = np.random.default_rng(5)
    words = [f"{a}{b}{c}" for a in "bdfk" for b in "aeiou" for c in ("", "n", "r", "st")]
    rows = list(ODD)
    for _ in range(12):
        rows.append(" ".join(rng.choice(words, 150)))
    base = rng.choice(words, 300).tolist()
    for i in range(12):
        base[20 * i + 5] = f"new{i}"
        rows.append(" ".join(base))
    rows += [rows[20], rows[20].upper(), rows[21]]
    return list(enumerate(rows, start=100))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), "doc_id long, text string").selectExpr("*", "'kept' AS n_words", "1 AS set").repartition(3)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(docs, percent):
    sets = {}
    for i, t in texts():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, percent=percent).collect()}
    assert found == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_near_duplicates_are_dropped_by_row(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("a", "b", "c"))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, three), (None, one), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (2, two), (3, three), (None, None)])


def test_quality_measures_and_ablation(docs):
    ledger = quality_rules.quality_ledger(docs)
    found = {r.doc_id: r for r in ledger.collect()}
    for i, t in texts():
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        grams = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        count = Counter(grams)
        covered = {k + j for k, g in enumerate(grams) if count[g] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_lines, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", t or ""))
    bits = [r.failed & quality_rules.policy_bits("v1") for r in found.values()]
    for r in quality_rules.ablation(ledger, "v1").collect():
        bit = 1 << list(quality_rules.RULES).index(r.rule)
        assert (r.n_failed, r.n_failed_alone) == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))


def passes_luhn(digits: str) -> bool:
    d = [int(c) for c in digits][::-1]
    return sum(d[::2] + [sum(divmod(2 * c, 10)) for c in d[1::2]]) % 10 == 0


def test_strict_personal_data_and_redaction(spark, docs):
    found = {r.doc_id: r for r in personal_data.personal_data_digest(docs).collect()}
    for i, t in texts():
        spans, counts = [], Counter()
        for kind, pattern in STRICT.items():
            for m in re.finditer(pattern, t or ""):
                digits = re.sub("[^0-9]", "", m[0])
                good = {
                    "email": True, "ip": kind != "ip" or all(int(x) < 256 for x in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15,
                }[kind]
                if good:
                    spans.append(f"{kind}:{m.start()}:{m.end()}")
                    counts[kind] += 1
        r = found[i]
        assert {k: r[f"n_{k}"] for k in STRICT} == {k: counts[k] for k in STRICT}
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(",")) | {""}
    rows = [(1, "call me at (212) 555-0100 or order 123-456-7890"), (2, "write joe[at]mail[dot]com é a@b.c"), (3, None)]
    clean = {r.id: r.text for r in personal_data.redacted(spark.createDataFrame(rows, "id int, text string")).collect()}
    assert clean == {1: "call me at [PHONE] or order 123-456-7890", 2: "write [EMAIL] é [EMAIL]", 3: None}


def test_positive_examples_are_proposed_whole(spark):
    rows = [(f"the {before}{re.sub('#', '5', value)} and then", re.sub("#", "5", value)) for before, value, good in personal_data._EXAMPLES if good]
    docs = spark.createDataFrame(rows, "text string, value string")
    proposed = personal_data._proposed(docs.text, personal_data._matches(docs.text, personal_data.STRICT["card"]))
    for r in docs.select("value", *[spans.alias(kind) for kind, spans in proposed.items()]).collect():
        assert r.value in {s.value for kind in proposed for s in r[kind] or []}


def test_phone_numbers_in_any_blocks_are_redacted(spark):
    # These numbers are made up for the test.
    numbers = ["2125550100", "0171 5550123", "01 55 50 10 00", "(212)555-0100", "0171/5550123"]
    rows = [(i, f"please call {n}, thanks") for i, n in enumerate(numbers)]
    other = ["call me on 2025-01-03, thanks", "it has 12345678 rows", "call f1234567890a", "my card is 4111 1111 1111 1112, thanks"]
    rows += list(enumerate(other, start=len(rows)))
    clean = [r.text for r in personal_data.redacted(spark.createDataFrame(rows, "id int, text string")).orderBy("id").collect()]
    assert clean == ["please call [PHONE], thanks"] * len(numbers) + other[:3] + ["my card is [CARD], thanks"]


def test_license_places(spark, docs):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    for i, t in texts():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places, labels = [], set()
        for phrase, label in license_scan.PHRASES.items():
            p = phrase.split()
            at = [k for k in range(len(w)) if w[k : k + len(p)] == p]
            places += at
            labels |= {label} if at else set()
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted(labels))
    changed = "permission is hereby granted, free of charge, to any person obtaining one copy of this software"
    row = license_scan.scan_licenses(spark.createDataFrame([(1, changed)], "doc_id int, text string")).first()
    assert (row.labels, row.base_labels) == ("mit", "") and 0.7 <= row.score < 1


def test_notice_followed_by_its_own_words_counts(spark):
    text = "released into the public domain the public domain the public domain"
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert (row.labels, row.score) == ("public-domain", 1.0)


def test_packing_holds_every_token_once(docs):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    tokenizer, size = Tokenizer.from_file(path), 256
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_pieces(docs, path, size=size).collect():
        pieces[r.id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts():
        made = b"".join(bytes(r.ids) for r in sorted(pieces[i], key=lambda r: r.piece))
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(made, "<u4").tolist() == ids
        assert all(r.length == size for r in pieces[i] if r.piece)
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= size
    room: list[int] = []  # first fit, longest first
    for n in sorted((r.length for rows in pieces.values() for r in rows), reverse=True):
        at = next((i for i, left in enumerate(room) if left >= n), len(room))
        room[at:at + 1] = [(room[at] if at < len(room) else size) - n]
    assert len(sequences) <= len(room)


def test_pieces_cover_original_bytes(docs):
    from sentencepiece import SentencePieceProcessor

    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    processor = SentencePieceProcessor(model_file=model)
    rows = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, model), model).collect()
    for r in rows:
        ids = processor.encode(r.text or "")
        assert (list(r.ids), r.decoded) == (ids, processor.decode(ids) if ids else "")
        assert not ids or r.ends[-1] == len((r.text or "").encode())
        data = (r.text or "").encode()
        for i, a, b in zip(r.ids, [0, *r.ends], r.ends, strict=False):
            if not processor.is_byte(i):
                assert data[a:b].replace(b" ", "▁".encode()) == processor.id_to_piece(i).encode() or a == 0


def test_normalizer_follows_compiled_character_map():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    own = sentence_pieces.Normalizer(proto.normalizer_spec)
    for t in ("ｈｅｌｌｏ ①②", "ﬁne é ㌔", "plain", "ガ ½"):
        out, ends = own.align(t.encode())
        assert out.decode() == library.normalize(t)
        assert ends[-1] == len(t.encode()) and (np.diff(ends) >= 0).all()


def test_token_blocks_round_trip_and_damage():
    rng = np.random.default_rng(2)
    for ids in ([], [7], [1] * 5000, rng.integers(0, 49408, 3000), rng.geometric(0.01, 60000), np.tile(np.arange(50), 300)):
        ids = np.array(ids, "<u4")
        block = token_coder.encode_block(ids)
        assert token_coder.decode_block(block).tolist() == ids.tolist()
    with pytest.raises(ValueError):
        token_coder.decode_block(block[:-1] + bytes([block[-1] ^ 1]))


@pytest.mark.parametrize(("name", "lower"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_words_before_symbols_are_encoded_once(name, lower):
    from tokenizers import Tokenizer

    path, signs = f"{TOKENIZERS}/{name}", "!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"
    tokenizer = Tokenizer.from_file(path)
    store = token_ids.PieceStore(lambda pieces: [e.ids for e in tokenizer.encode_batch([p.decode() for p in pieces], add_special_tokens=False)])
    rows = [f"a plain{c} b" for c in signs] + ["x<|endoftext|>y", "it's_a b|c 1=\u0338 é~'s $'ll a'$ A-B"]
    ids, at = token_ids.encode_texts(store, pa.array(rows), lower=lower)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:], strict=False)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in rows]
    assert [p for p in store.known if b"plain" in p] == [b" plain"]


def test_token_files_keep_document_order(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    token_files.write_token_files(docs, str(tmp_path / "files"), path, end_id=1, lower=True)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    tokenizer, at = Tokenizer.from_file(path), 0
    for i, t in texts():
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        r = found[i]
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_vector_search_is_exact_with_ties(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-3, 4, (400, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1, None, 2, 3, 4, 5]), (902, [1, 2])]
    table = spark.createDataFrame(rows, "id long, v array<long>")
    found = {tuple(r) for r in vector_search.top_inner_products(table, table.where("id % 50 = 0")).collect()}
    want = set()
    for q in range(0, 400, 50):
        score = x @ x[q]
        order = [j for j in np.lexsort((np.arange(400), -score)) if j != q][:5]
        want |= {(q, k + 1, int(j), int(score[j])) for k, j in enumerate(order)}
    assert found == want


def test_shards_differ_by_one_and_keep_copies(spark):
    rows = [(i, f"copy {i % 9}" if i < 60 else f"text {i}") for i in range(403)]
    found = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, link string"), shards=8).collect()
    slots, groups = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        groups[r.link].add(r.shard)
    assert sorted(map(len, slots.values())) == [50] * 5 + [51] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in groups.values())


def test_shards_keep_copies_beside_a_group_larger_than_a_shard(spark):
    rows = [(i if i < 4790 else None, "hot" if i % 3 == 0 else f"pair {i // 6} {i % 3}" if i < 2400 else None) for i in range(4800)]
    found = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, link string"), shards=16).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r.link].add(r.shard)
    assert Counter(r.shard for r in found) == dict.fromkeys(range(16), 300)
    assert len(groups.pop("hot")) == 6 and len(groups.pop(None)) > 1
    assert len(groups) == 800 and all(len(s) == 1 for s in groups.values())


def test_shards_split_few_groups_when_all_documents_are_linked(spark):
    rows = [(i, f"group {i // 7}") for i in range(700)]
    found = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, link string"), shards=16).collect()
    groups = defaultdict(set)
    for r in found:
        groups[r.link].add(r.shard)
    assert sorted(Counter(r.shard for r in found).values()) == [43] * 4 + [44] * 12
    assert sum(len(s) > 1 for s in groups.values()) < 16


def test_documents_ask_for_the_shard_of_most_neighbours(spark):
    rng = np.random.default_rng(3)
    label = {u: int(rng.integers(4)) for u in range(40)}
    pairs = sorted({tuple(sorted(rng.choice(40, 2, replace=False).tolist())) for _ in range(90)})
    placed = spark.createDataFrame([(u, k, 1, label[u]) for k, pair in enumerate(pairs) for u in pair], "unit long, key long, n long, label int")
    filled = [0.5, 1.0, 0.25, 0.9]
    placed = sharding.dealt(placed, "key", placed.where("key < 3").select("key").distinct(), "unit")
    found = {r.unit: r for r in sharding.wishes(placed, sharding.votes(placed, 4), filled).collect()}
    for u in {u for pair in pairs for u in pair}:
        near = [label[a + b - u] for a, b in pairs if u in (a, b)]
        suits = [near.count(s) / len(near) - filled[s] for s in range(4)]
        assert suits[found[u].goal] == pytest.approx(max(suits), abs=1e-5)
        assert found[u].gain == pytest.approx(max(suits) - suits[label[u]], abs=1e-5)


def test_quotas_admit_what_gains_most():
    asked = [(0, 1, 5, 10), (0, 1, 2, 10), (2, 1, 2, 10), (1, 0, 0, 4)]
    assert sharding.quotas(asked, {0: 30, 1: 20, 2: 10}, 30) == [(1, 5, 1.0), (1, 2, 0.2), (0, 0, 1.0)]


def test_linked_pairs_of_documents_share_a_shard(spark):
    """Communities of ten documents, one key that a third of all have, and ids that occur twice or never.

    Labels drawn at random would cut seven of eight pairs.
    """
    docs = spark.createDataFrame([(i if i else None, None) for i in range(1200)] + [(7, None)], "doc_id long, link string")
    pairs = [(i, i + step) for i in range(1, 800) for step in range(1, 6) if i % 10 + step < 10]
    links = [(i, f"{a}-{b}") for a, b in pairs for i in (a, b)] + [(i, "common") for i in range(800, 1200)] + [(5000, "1-2"), (3, None)]
    found = sharding.balanced_shards(docs, shards=8, links=spark.createDataFrame(links, "id long, key string")).collect()
    assert sorted(Counter(r.shard for r in found).values()) == [150] * 7 + [151]
    shard = {r.doc_id: r.shard for r in found}
    assert sum(shard[a] != shard[b] for a, b in pairs) < len(pairs) / 4


def test_chats_are_repaired_at_least_cost(spark):
    turns = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 2, "assistant", "c"),
        (3, 0, "assistant", "first"), (4, 0, None, None), (4, 0, None, None),
    ]
    long = [(5, i, "user" if i % 2 == 0 else "assistant", str(i)) for i in range(9000)]
    rows = chat_format.formatted_chats(spark.createDataFrame(turns + long, "conv_id long, turn long, role string, text string")).collect()
    found = {r.conv_id: r for r in rows if r.conv_id < 5}
    assert found[1].cost == 0 and found[1].text == "<|user|>\nhi<|end|>\n<|assistant|>\nyes<|end|>\n"
    assert found[2].cost == 1 and found[2].text == "<|user|>\na\nb<|end|>\n<|assistant|>\nc<|end|>\n"
    assert found[3].cost == 2 and found[3].text == "<|user|>\n<|end|>\n<|assistant|>\nfirst<|end|>\n"
    assert found[4].n_turns == 1
    parts = sorted((r for r in rows if r.conv_id == 5), key=lambda r: r.segment)
    whole = "".join(r.text for r in parts)
    assert len(parts) == 3 and sum(r.cost for r in parts) == 0
    assert whole == "".join(f"<|{r}|>\n{t}<|end|>\n" for _, _, r, t in long)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for made in (
        near_duplicates.near_duplicates(docs), quality_rules.quality_ledger(docs), license_scan.scan_licenses(docs), personal_data.personal_data_digest(docs),
        packing.packed_digest(docs, f"{TOKENIZERS}/byte_bpe_50k.json"), sharding.shard_digest(docs),
        chat_format.formatted_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ):
        assert made.count() == 0
    vectors = spark.createDataFrame([], "id long, v array<long>")
    assert vector_search.top_inner_products(vectors, vectors).count() == 0


def test_stages_keep_columns_with_clashing_names(spark, tmp_path):
    """All texts, numbers and names here are made up."""
    rng = np.random.default_rng(9)
    words = [f"{a}{b}{c}" for a in "bdfk" for b in "aeiou" for c in ("n", "r", "st")]
    prose = lambda: " ".join(rng.choice(words, 80))
    texts = [prose() + " mail ann@example.com", prose(), prose(), None, "", "too short"]
    texts += [texts[1], texts[0]]
    rows = [(i, t, None if t is None else len(t)) for i, t in enumerate(texts)] + [(1, texts[1], len(texts[1])), (None, prose(), 0)]
    extra = ["n_words", "failed", "row_key", "spans", "base_spans", "doubtful", "made", "row", "component_id", "copy"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").repartition(3)
    docs = docs.selectExpr("*", *[f"concat('{c} of ', doc_id) AS {c}" for c in extra])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {tuple(r) for r in docs.collect()}
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == ["doc_id", "text", "n_chars", *extra]
        kept = docs.collect()
        if name != "personal data":
            assert {tuple(r) for r in kept} <= before
        assert all(r[c] == (None if r.doc_id is None else f"{c} of {r.doc_id}") for r in kept for c in extra)
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept) == [(False, 0), (False, 1), (False, 2), (True, 0)]
    clean = next(r for r in kept if r.doc_id == 0)
    assert clean.text.endswith(" mail [EMAIL]") and clean.n_chars == len(clean.text)
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == {0, 1, 2, None} and all(len(r.ids) == 4 * r.length for r in pieces)


def test_pipeline_on_a_table_of_documents(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in texts()], "doc_id long, text string, lang string, source string, n_chars long")
    for name, rows in (("some", docs), ("none", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert found and {r.doc_id for r in found} <= {i for i, t in texts() if len((t or "").split()) >= 50}
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").isEmpty()
