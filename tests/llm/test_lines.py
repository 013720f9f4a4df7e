import re

from encore.llm.lines import dedup_lines
from tests.llm.texts import ODD, docs, stored


def cut(text):
    """Pieces as (text, separator behind it): lines, cut after sentences that end 20 characters or more behind the last end."""
    out = []
    for line in text.split("\n"):
        begin = 0
        for end in re.finditer(r"[.!?] ", line):
            if end.start() >= 20 and not re.search(r"[.!?]", line[end.start() - 20 : end.start()]):
                out.append((line[begin : end.end() - 1], " "))
                begin = end.end()
        out.append((line[begin:], "\n"))
    return out


def plain(rows, window=3, long=120):
    """Removal by a dictionary of windows, document by document."""
    order = sorted({(r.doc_id is not None, r.doc_id or 0, r.text) for r in rows if r.text}, key=lambda x: x[:2])
    seen, out = {}, {}
    for has_id, i, text in order:
        pieces = cut(text)
        full = [(k, x.strip(" ")) for k, (x, _) in enumerate(pieces) if x.strip(" ")]
        drop = set()
        for a in range(len(full)):
            sizes = [window] if a == 0 or a + window <= len(full) else []
            sizes += [k for k in range(1, window) if a + k <= len(full) and sum(len(x) for _, x in full[a : a + k]) >= long][:1]
            for size in sizes:
                part = full[a : a + size]
                if seen.setdefault((size, *(x for _, x in part)), (i, has_id, a)) != (i, has_id, a):
                    drop.update(range(part[0][0], part[-1][0] + 1))
        lines, line = [], []
        for k, (x, behind) in enumerate(pieces):
            line += [x] if k not in drop else []
            if behind == "\n":
                whole = k in drop and not line
                lines += [] if whole else [" ".join(line)]
                line = []
        out[i if has_id else None, text] = "\n".join(lines)
    return [(r.doc_id, out.get((r.doc_id, r.text), r.text)) for r in rows]


def check(df):
    got = dedup_lines(df)
    assert got.columns == [*df.columns, "removed_lines"]
    assert sorted(map(str, ((r.doc_id, r.text) for r in got.collect()))) == sorted(map(str, plain(df.collect())))


def test_repeated_windows_are_removed(spark):
    check(docs(spark, ODD + [
        (10, "a\nb\nc\nd\ne"), (11, "x\nb\n\n c \nd\ne\ny"), (12, "a\nb\nz"), (13, "p\nq\nr\np\nq\nr\np\nq"),
        (14, "short"), (15, "short"), (16, "b\nc\nd"), (17, "k\n" * 50),
    ]))


def test_passages_inside_lines_are_removed(spark):
    """All texts are made up."""
    three = "The mill by the river was sold in spring. Nobody in the village knew the buyer. He came by night with two carts. "
    one = "The old bridge, " + "which many had crossed on their way to the market, " * 3 + "fell at last. "
    rows = [
        (1, f"A tale of the valley begins like this. {three}Then it rained.\nEnd"), (2, f"{one}It was never built again by anyone."),
        (3, f"My notes on local history, first part. {three}More on this will follow in the summer.\nBye"),
        (4, f"Somebody told me about it only yesterday. {one.strip()}\nSo I went there."), (5, "Yes. No. Well.\nx"), (6, "y\nYes. No. Well."),
    ]
    check(docs(spark, rows))
    got = {r.doc_id: r.text for r in dedup_lines(docs(spark, rows)).collect()}
    assert got == dict(rows) | {
        3: "My notes on local history, first part. More on this will follow in the summer.\nBye",
        4: "Somebody told me about it only yesterday.\nSo I went there.",
    }


def test_stored_documents(spark):
    check(stored(spark))


def test_empty_table(spark):
    assert dedup_lines(docs(spark, ODD).limit(0)).count() == 0
