import random
import re

from spendcast.llm.personal_data import FORMS, KINDS, find_personal_data, formed_spans, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_card(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return 14 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def by_plain_patterns(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                     "card": is_card(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if valid:
                spans.append((m.start(), FORMS.index(kind), m.end()))
    return sorted(spans)


def test_formed_spans_match_plain_patterns():
    random.seed(2)
    # Made-up fragments, among them a card number that is only an example.
    pieces = ["a", "@", ".", "1", "2", "255", "0256", "-", " ", "+", "(", "49", "é", "4111111111111111", "%", "b.c", "1.2.3"]
    for _ in range(20_000):
        text = "".join(random.choices(pieces, k=random.randint(0, 14)))
        assert formed_spans(text) == by_plain_patterns(text), text


def test_long_texts_without_a_match_stay_linear():
    for piece in ("a", "1", "1.", "a@", "@a.b", "+1", "+1(", "a.b-"):
        formed_spans(piece * 200_000)


def corpus():
    """Made-up letters: one name stands beside its address and, in another text, alone."""
    random.seed(3)
    words = ["".join(random.choices("abcdefghijklmnop", k=random.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(400):
        text = " ".join(random.choices(words, k=40))
        rows.append((i, f"{text} Quillfeather quill@example.org {' '.join(random.choices(words, k=9))}" if i % 40 == 0 else text))
    copied = f"{' '.join(words[:12])} Zebulon zeb@example.com {' '.join(words[12:24])}"
    return rows + [(1000, "é Ask Quillfeather."), (1001, None), (1002, ""), *[(2000, copied)] * 50]


def test_names_are_found_by_their_company_and_copies_prove_nothing(frame):
    docs = frame([(*r, "clash") for r in corpus()], "doc_id long, text string, spans string")
    found = find_personal_data(docs)
    rows = found.collect()
    kinds = {r.doc_id: [KINDS[s.kind] for s in r.spans] for r in rows}
    assert len(rows) == len(corpus()) and kinds[0] == kinds[40] == ["term", "email"]
    assert kinds[1000] == ["term"] and kinds[2000] == ["email"] and kinds[1001] == kinds[1002] == kinds[1] == []
    clean = {r.doc_id: r.text for r in sanitise(found).collect()}
    assert clean[1000] == "é Ask [term]." and clean[1001] is None and "Zebulon [email]" in clean[2000]


def test_empty_table(frame):
    assert find_personal_data(frame([], "doc_id long, text string")).collect() == []
