import random

from vitrine.llm import line_dedup


def test_short_texts_lose_long_boilerplate(make_docs, words):
    passage = words(40)
    rows = [(k, f"{passage}\nown {k}", f"site{k}") for k in range(12)] + [(50 + k, f"{passage}\n \n", f"site{k}") for k in range(2)]
    got = {r.doc_id: (r.text, r.removed) for r in
           line_dedup.drop_boilerplate_lines(make_docs(rows), removed_col="removed").collect()}
    assert all(got[k] == (f"own {k}", 1) for k in range(12))
    # Nothing in these is their own.
    assert all(got[50 + k] == (f"{passage}\n \n", 0) for k in range(2))


def test_long_passages_with_a_third_of_the_rows_on_one_site(make_docs, words):
    passages = [words(30) for _ in range(6)]
    site = lambda k: "big" if k % 3 == 0 else f"site{k % 19}"
    rows = [(100 * p + k, f"{words(20)}\n{passage}", site(k + p)) for p, passage in enumerate(passages) for k in range(10)]
    # Copies of one document on six sites.
    rows += [(1000 + k, f"{passages[0][:90]}\nThe end", f"site{k}") for k in range(6)]
    got = {r.doc_id: (r.text, r.removed) for r in
           line_dedup.drop_boilerplate_lines(make_docs(rows), removed_col="removed").collect()}
    assert all(got[k] == (text.splitlines()[0], 1) for k, text, _ in rows[:60])
    assert all(got[k] == (text, 0) for k, text, _ in rows[60:])


def test_lines_equal_plain_counting(make_docs, words):
    pick = random.Random(9)
    pool = [words(pick.randint(1, 12)) for _ in range(60)] + ["", "  "]
    rows = [(k, "\n".join(pick.choice(pool[: pick.choice([8, 62])]) + pick.choice(["", " "]) for _ in range(pick.randint(1, 12)))
             + pick.choice(["", f"\nown {k}"]), f"site{k % 15}") for k in range(150)]
    rows += [(200, "\n".join([*pool[:8], "own"] * 500), "site1"), (201, None, "site1"), (202, "", "site2"), (203, rows[0][1], None)]
    sites = {}
    for _, text, site in rows:
        for line in (text or "").split("\n") if site else []:
            sites.setdefault(line.strip(" "), set()).add(site)
    shared = {line: len(found) for line, found in sites.items() if line and len(found) >= 5}
    needed = lambda line: 5 if len(line) >= 30 else 10
    got = {r.doc_id: (r.text, r.removed) for r in
           line_dedup.drop_boilerplate_lines(make_docs(rows), removed_col="removed").collect()}
    for k, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared.get(x.strip(" "), 0) < needed(x.strip(" "))]
        own = any(x.strip(" ") and x.strip(" ") not in shared for x in lines)
        assert got[k] == (("\n".join(kept), len(lines) - len(kept)) if own else (text, 0)), k
