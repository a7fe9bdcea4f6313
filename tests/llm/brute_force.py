"""Plain versions of corpus operators, for small inputs."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def keep_unrepeated(rows, length):
    """doc_id -> (words, removed, kept words) with every run of `length` words compared."""
    first, words = {}, {}
    for doc_id, text in rows:
        words[doc_id] = found = WORD.findall(text or "")
        for i in range(len(found) - length + 1):
            run = tuple(found[i : i + length])
            first[run] = min(first.get(run, doc_id), doc_id)
    result = {}
    for doc_id, found in words.items():
        gone = set()
        for i in range(len(found) - length + 1):
            if first[tuple(found[i : i + length])] < doc_id:
                gone.update(range(i, i + length))
        result[doc_id] = (len(found), len(gone), [w for i, w in enumerate(found) if i not in gone])
    return result


def similar_groups(rows, size=5, percent=80):
    """doc_id -> (shingles, smallest linked doc_id) with every pair that shares a shingle compared."""
    sets, parent = {}, {}
    for doc_id, text in rows:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(found[i : i + size]) for i in range(len(found) - size + 1)] or ([tuple(found)] if found else [])
        sets[doc_id], parent[doc_id] = frozenset(runs), doc_id

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    holders = defaultdict(list)
    for doc_id, runs in sets.items():
        for run in runs:
            holders[run].append(doc_id)
    for doc_id, runs in sets.items():
        for other, both in Counter(o for run in runs for o in holders[run] if o < doc_id).items():
            if 100 * both >= percent * (len(runs) + len(sets[other]) - both):
                a, b = root(doc_id), root(other)
                parent[max(a, b)] = min(a, b)
    return {doc_id: (len(runs), root(doc_id)) for doc_id, runs in sets.items()}


def collapse_runs(text):
    """([(start, length, period)], text without repetitions) with every place tried for every period."""
    words, runs = WORD.findall(text or ""), {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    runs.setdefault((start, i), period)
                start = i - period + 1
    gone = {i for (start, end), period in runs.items() for i in range(start + period, end)}
    found = sorted((start, end - start, period) for (start, end), period in runs.items())
    return sorted(found, key=lambda run: (run[0], run[2])), " ".join(w for i, w in enumerate(words) if i not in gone)


def mark_copies(rows):
    """(doc_id, keep_id, group size, kept, checksum) of every row."""
    plain = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for _, text in rows]
    groups = defaultdict(list)
    for (doc_id, _), text in zip(rows, plain):
        groups[text].append(doc_id)
    return [(doc_id, max(groups[t]), len(groups[t]), doc_id == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for (doc_id, _), t in zip(rows, plain)]


def audit_orders(documents, labels):
    """The filter audit with the filters applied one by one in every order."""
    marks, first, parts = {d: (q, t) for d, q, t in labels}, {}, defaultdict(list)
    for doc_id, text, _ in documents:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, lang in documents:
        text = text or ""
        words = WORD.findall(text)
        failed = "".join(name for name, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), first[text] < doc_id)) if bad)
        parts[lang or ""].append((doc_id, failed))
    result = []
    for part, rows in parts.items():
        steps, shares = [], Counter()
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                lost = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                shares[name] += len(lost)
                good, toxic = (sum(marks.get(d, (0, 0))[k] for d, _ in lost) for k in (0, 1))
                steps.append((name, part, "".join(order), step, len(left), len(lost),
                              sum(name in failed for _, failed in rows) - len(lost), sum(failed == name for _, failed in rows), good, toxic))
        result += [(*row, shares[name]) for name, *row in steps]
    return result
