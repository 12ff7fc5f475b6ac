"""Personal data, phrases and conversation repair against plain versions."""

import heapq
import re
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from tests.conftest import sf_dir
from vidcat.llm import conversations, personal_data, phrases, queries
from vidcat.sources.tables import read_table

# Made up for the test: no value belongs to anybody.
PERSONAL = [
    "Mail a.b@mail.example.com%c@d.org now, x@@y.z @a.b q@nodot", "1.2.3.4.5.6.7.8 256.1.1.1 0000010.0.0.1", "card 4111 1111 1111 1111, 4111111111111112",
    "+49 (30) 123-456789. +1 23 +123456789012345678", "iban DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00", "ssn 078-05-1120", "no word 078-05-1120",
    "call 555-010-9999 today", None, "", "é😀 é@x.yz é1.1.1.1", "a" * 200_000, "1" * 200_000, "9." * 50_000, "a@" * 50_000, "+1" * 20_000,
]


def plain_spans(text):
    """The certain kinds by the patterns as written."""
    def digits(t):
        return re.sub("[^0-9]", "", t)

    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    ]
    found = [(m.start(), k, kind, m.end()) for k, (kind, p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_certain_spans_equal_the_plain_patterns(spark):
    texts = [t for t in PERSONAL if t is None or len(t) < 1000] + [r.text for r in read_table(spark, sf_dir("sf0.01"), "documents").select("text").collect()]
    random = np.random.default_rng(5)
    texts += ["".join(random.choice(list("a1.@+ -(9é"), 60)) for _ in range(3000)]
    for text in texts:
        found = [s[:3] for s in personal_data.personal_spans(text or "") if s[0] in personal_data.CERTAIN_KINDS]
        assert found == plain_spans(text or "")


def test_checks_and_words_nearby_decide_the_other_kinds(spark):
    docs = spark.createDataFrame([(i % 15, t, "x") for i, t in enumerate(PERSONAL)], "doc_id long, text string, spans string")
    rows = personal_data.find_personal_data(docs).collect()
    found = {r.text: [s.kind for s in r.personal_data] for r in rows}
    assert len(rows) == len(PERSONAL) and rows[0].spans == "x"
    assert found["iban DE89 3704 0044 0532 0130 00"] == ["iban"] and found["DE88 3704 0044 0532 0130 00"] == []
    assert found["ssn 078-05-1120"] == ["ssn"] and found["no word 078-05-1120"] == []
    assert found["call 555-010-9999 today"] == ["local_phone"] and found[None] == found[""] == []
    assert personal_data.redact("Mail a@b.cd now", personal_data.personal_spans("Mail a@b.cd now")) == "Mail [EMAIL] now"
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_personal_data_rows(spark):
    docs = {r.doc_id: r.text or "" for r in read_table(spark, sf_dir("sf0.001"), "documents").collect()}
    rows = queries.personal_data(spark, sf_dir("sf0.001")).collect()
    assert len(rows) == len(docs)
    for r in rows:
        base = plain_spans(docs[r.doc_id])
        text = ",".join(f"{k}:{s}:{e}" for k, s, e in base)
        assert r.base_sha256 == sha256(text.encode()).hexdigest() and r.n_email == sum(k == "email" for k, *_ in base)


def plain_phrases(rows, least, top):
    """The phrase table by counting every sequence in every text."""
    counts, n = Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    found = {}
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    absorbed = {}
    for p, a in frequent.items():
        for size in range(2, len(p) - 1):
            for i in range(1, len(p) - size + 1):
                inner = (p[0], *p[i:i + size])
                absorbed[inner] = max(absorbed.get(inner, 0), a)
    for p, a in frequent.items():
        if 100 * absorbed.get(p, 0) >= 80 * a:
            continue
        cuts = [(2_000_000 * a // (counts[p[:k + 1]] + counts[p[0], *p[k + 1:]]), k) for k in range(1, len(p) - 1)]
        score, k = min(cuts)
        found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k + 1]], counts[p[0], *p[k + 1:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
            for lang, own in found.items() for i, (score, a, p, left, right) in enumerate(sorted(own)[:top])}


@pytest.fixture()
def odd_texts(spark):
    # Made up for the test: copies, long runs of one word, separators of all kinds, words that only look alike.
    rows = [("en", "New York is not new york: new\tYORK city! " * 20), (None, "a b c d e " * 50), ("en", None), ("en", ""), (None, "..."), ("de", "x " * 5000)]
    rows += [("en", "the big New York deal, big deal")] * 12 + [("fr", "É a É\x0ba é b\x0c\x1d c d")] * 9
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.mark.parametrize("weak", [False, True])
def test_phrases_match_plain_counts(spark, odd_texts, weak, monkeypatch):
    stored = read_table(spark, sf_dir("sf0.001"), "documents").select("lang", "text")
    for docs, least, top in ((odd_texts, 5, 7), (stored, 8, 300), (odd_texts.limit(0), 5, 7)):
        if weak and docs is stored:
            continue
        expected = plain_phrases([(r.lang, r.text) for r in docs.collect()], least, top)
        found = phrases.mine_phrases(docs, top, least).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_sequences_with_one_hash_stay_apart(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(phrases, "_next_hash", lambda hashes, words: hashes * np.uint64(0))
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"], "chunk": ["a b a b . . .", "a b . . ."]})
    found = phrases._Sequences(batch, 3)
    first, group = found.distinct(found.starts(2), 2)
    assert sorted(found.text_at(first, 2).to_pylist()) == ["a b", "a b", "b a"] and len(group) == 4


def plain_repair(initials, faults):
    """Cheapest (cost, edits) by searching forwards over all edit sequences in order."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, state = heapq.heappop(queue)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(initials) and state in ("", "a"):
            return cost, audit
        following = "a" if state == "u" else "u"
        if cost < 4 * len(initials) + 9:
            heapq.heappush(queue, (cost + 3, audit + "I", i, following))
        if i < len(initials):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, state))
            if faults[i] not in "bd":
                extra = 3 * (faults[i] == "t")
                heapq.heappush(queue, (cost + extra + 3, audit + "R", i + 1, following))
                if initials[i] == following or initials[i] == "s" and state == "":
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, "s" if initials[i] == "s" else following))
    raise AssertionError("no repair")


def test_repairs_are_the_cheapest():
    for size in range(5):
        for initials in product("sua-", repeat=size):
            for faults in product(".bt", repeat=size):
                assert conversations.cheapest_edits("".join(initials), "".join(faults)) == plain_repair(initials, faults)
    random = np.random.default_rng(2)
    for _ in range(300):
        initials, faults = "".join(random.choice(list("suuaa-"), 14)), "".join(random.choice(list("...bdt"), 14))
        assert conversations.cheapest_edits(initials, faults) == plain_repair(initials, faults)
    assert conversations.cheapest_edits("ua" * 50_000, "." * 100_000) == (0, "KK" * 50_000)


def test_conversations_are_repaired(spark):
    # Made up for the test: chat turns with every fault.
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi?", "x"), (1, 3, "user", "Hi?", "x"), (1, 4, "assistant", "Hello", "x"),
        (2, None, "user", None, "x"), (2, 5, "assistant", "Yes. \n", "x"), (2, 5, "assistant", "Yes. \n", "x"), (3, 7, None, "!", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")
    repair = conversations.ConversationRepair(table)
    found = {r.conv_id: tuple(r)[1:] for r in repair.report.collect()}
    assert found == {1: (1, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 1, 1, 0, 1, 11, "DIKD"), 3: (0, 0, 0, 0, 0, 4, "D")}
    messages = {(r.conv_id, r.position): f"{r.role}:{r.text}" for r in repair.messages().collect()}
    assert messages == {(1, 0): "system:Be kind.", (1, 1): "user:Hi?", (1, 2): "assistant:Hello", (2, 0): "user:", (2, 1): "assistant:Yes. \n"}
    digests = {r.conv_id: r.repaired_sha256 for r in repair.digests().collect()}
    assert digests == {1: sha256(b"system:Be kind.\nuser:Hi?\nassistant:Hello").hexdigest(), 2: sha256(b"user:\nassistant:Yes. \n").hexdigest(), 3: sha256(b"").hexdigest()}
    empty = conversations.ConversationRepair(table.limit(0))
    assert empty.report.count() == empty.messages().count() == empty.digests().count() == 0


def test_a_long_conversation_crosses_batches(spark):
    rows = spark.range(30_000).selectExpr("id % 3 DIV 2 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('message ', id, '.') AS text")
    repair = conversations.ConversationRepair(rows)
    kept = {r.conv_id: r.audit for r in repair.report.collect()}
    assert len(kept[0]) >= 20_000 and len(kept[1]) >= 10_000
    assert {r.conv_id: r["count"] for r in repair.messages().groupBy("conv_id").count().collect()} == {
        k: sum(e != "D" for e in audit) for k, audit in kept.items()}
