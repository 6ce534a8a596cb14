"""Removal of passages that an earlier document already has.

Two documents share a passage when they have a string of ``length`` bytes in common.
Every such string has a smallest hash among its short substrings, its anchor, so equal
strings have equal anchors.  Anchors that two documents have are found first.  The text
around them is then gathered by anchor and indexed: within a part of the anchors, the
rows of a Burrows-Wheeler transform are split by backward extension, one symbol at a time
and breadth first, into intervals that share longer and longer prefixes, until
``length`` is reached.  Strings in one interval are equal, and the smallest document id
among them keeps the string.

Text around an anchor that very many places share would be too much for one part.  There
each string of ``length`` bytes goes to a part by its own hash instead, once for each chunk
with the smallest and largest id that have it, and the chunk gets the owner back.  Such a
string travels as a digest of 128 bits.

Documents travel in chunks and anchors in parts of bounded size; what passes between
them is packed by chunk and part, and strings that a chunk repeats are sent once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import free_name

LENGTH = 50
_SHORT = 20
CHUNK_BYTES = 6 << 20
PART_BYTES = 1 << 20
COMMON = 128
_STEP = 64
_FACTOR = 0x9E3779B97F4A7C15
_WEIGHTS = np.random.default_rng(50).integers(1 << 62, 1 << 63, LENGTH, np.uint64) * np.uint64(2) + np.uint64(1)
_LAST = np.iinfo(np.int64).max
_BLOCK = 1 << 19


def anchor_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text and the strings they stand for: ``(codes, firsts, ends)``.

    The strings of ``LENGTH`` bytes that start at ``firsts[i]`` up to, not including,
    ``ends[i]`` all have the anchor ``codes[i]``.
    """
    if len(data) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    least = np.concatenate([_least_hashes(data[i:i + _BLOCK + LENGTH - 1])
                            for i in range(0, len(data) - LENGTH + 1, _BLOCK)])
    firsts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    codes = least[firsts] * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ codes >> np.uint64(29), firsts, np.append(firsts[1:], len(least))


def _least_hashes(data: np.ndarray) -> np.ndarray:
    """Smallest hash of a substring of ``_SHORT`` bytes in each string of ``LENGTH`` bytes."""
    one = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    two = one[:-1] * np.uint64(0xA0761D6478BD642F) + one[1:]
    four = two[:-2] * np.uint64(0xE7037ED1A0B428DB) + two[2:]
    eight = four[:-4] * np.uint64(0x8EBC6AF09C88C6E3) + four[4:]
    sixteen = eight[:-8] * np.uint64(0x589965CC75374CC3) + eight[8:]
    least = sixteen[:-4] * np.uint64(0x1D8E4E27C47D124F) + four[16:]
    least ^= least >> np.uint64(32)
    least *= np.uint64(0xC2B2AE3D27D4EB4F)
    width, wanted = 1, LENGTH - _SHORT + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def string_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of each string of ``LENGTH`` bytes in a text of that length or more."""
    return np.concatenate([_mixed(_polynomials(data[i:i + _BLOCK + LENGTH - 1]))
                           for i in range(0, len(data) - LENGTH + 1, _BLOCK)])


def _polynomials(data: np.ndarray) -> np.ndarray:
    wide, width, taken = data.astype(np.uint64) + np.uint64(1), 1, 0
    total = np.zeros(len(data) - LENGTH + 1, np.uint64)
    while True:
        factor = np.uint64(pow(_FACTOR, width, 1 << 64))
        if LENGTH & width:
            total = total * factor + wide[taken:taken + len(total)]
            taken += width
        if taken == LENGTH:
            return total
        wide = wide[:-width] * factor + wide[width:]
        width *= 2


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ codes >> np.uint64(32)


def _strings(data: np.ndarray) -> np.ndarray:
    """Every string of ``LENGTH`` bytes, as rows of a view."""
    return np.lib.stride_tricks.sliding_window_view(data, LENGTH)


def distinct_strings(text: np.ndarray, places: np.ndarray, codes: np.ndarray, docs: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the different strings, their hashes out of ``codes``, and the smallest
    and largest document of each.  Strings whose hashes clash stay apart.
    """
    order = np.argsort(codes, kind="stable")
    places, codes, docs = places[order], codes[order], docs[order]
    starts = np.concatenate([[True], codes[1:] != codes[:-1]])
    strings = _strings(text)
    for i in range(1, len(places), _BLOCK):
        here = slice(i, i + _BLOCK)
        same = np.flatnonzero(~starts[here]) + i
        starts[same[(strings[places[same]] != strings[places[same - 1]]).any(axis=1)]] = True
    starts = np.flatnonzero(starts)
    return (places[starts], codes[starts], np.minimum.reduceat(docs, starts),
            np.maximum.reduceat(docs, starts))


def second_hashes(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash of the string at each place that has nothing in common with the first one."""
    return np.concatenate([np.empty(0, np.uint64), *(
        _mixed(_strings(text)[places[i:i + _BLOCK]].astype(np.uint64) @ _WEIGHTS)
        for i in range(0, len(places), _BLOCK))])


class Owners:
    """Digests of strings that some document owns, for finding them in other texts."""

    def __init__(self, digests: bytes, owners: np.ndarray):
        codes, checks = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        order = np.argsort(codes, kind="stable")
        self.codes, self.checks, self.owners = codes[order], checks[order], owners[order]
        self.marks = np.zeros(1 << 22, bool)  # a quick test that few other strings pass
        self.marks[self.codes >> np.uint64(42)] = True
        self.most = int(np.unique(self.codes, return_counts=True)[1].max(initial=0))

    def taken(self, data: np.ndarray, doc: int) -> np.ndarray:
        """Starts of the strings that a document with a smaller id than ``doc`` owns."""
        if not self.most or len(data) < LENGTH:
            return np.empty(0, np.int64)
        codes = string_hashes(data)
        places = np.flatnonzero(self.marks[codes >> np.uint64(42)])
        first = np.searchsorted(self.codes, codes[places])
        known = self.codes[np.minimum(first, len(self.codes) - 1)] == codes[places]
        places, first = places[known], first[known]
        if not len(places):
            return places
        codes, checks, found = codes[places], second_hashes(data, places), []
        for i in range(self.most):  # more than one only where first hashes clash
            at = np.minimum(first + i, len(self.codes) - 1)
            found.append(places[(self.codes[at] == codes) & (self.checks[at] == checks)
                                & (self.owners[at] < doc)])
        return np.unique(np.concatenate(found))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _by_part(codes: np.ndarray, parts: int) -> np.ndarray:
    """Part of an anchor above 32 bits of its code."""
    return (codes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | codes & np.uint64(0xFFFFFFFF)


def shared_intervals(text: np.ndarray, length: int) -> np.ndarray:
    """Number of the interval of each place: places with the same number start equal
    strings of ``length`` symbols.  ``text`` has symbols from 0 to 256.
    """
    order = _sorted_places(text, length)
    before = text[order - 1]  # the transform; the text is read as a ring
    extended = np.argsort(before.astype(np.int16), kind="stable")
    symbols = before[extended]
    starts = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    # A row and the one above it go on together unless an interval ends between the rows
    # that they extend.  Rows that start an interval go on starting one.
    rows = np.flatnonzero(~starts)
    upper, lower = extended[rows - 1], extended[rows]
    for _ in range(length - 1):
        intervals = np.cumsum(starts, dtype=np.int32)
        apart = np.flatnonzero(intervals.take(upper) != intervals.take(lower))
        starts[rows[apart]] = True
        if len(apart) > len(rows) // 8:  # most of these have been apart for a while
            together = ~starts[rows]
            rows, upper, lower = rows[together], upper[together], lower[together]
    numbers = np.empty(len(text), np.int64)
    numbers[order] = np.cumsum(starts) - 1
    return numbers


def _sorted_places(text: np.ndarray, length: int) -> np.ndarray:
    """Places of a ring of symbols, sorted by the ``length`` symbols or more that follow."""
    rank, held, bits = text.astype(np.int64), 1, 9
    places = np.arange(len(text))
    place_bits = len(text).bit_length()
    while True:
        # As many neighbouring ranks as fit in 63 bits make the next, longer key.  With its
        # place in the lowest bits a key needs no argsort, which takes far longer than a sort.
        packed = 2 * bits + place_bits <= 63
        room = 63 - place_bits if packed else 63
        join = max(2, min(room // bits, -(-length // held)))
        key = rank
        for k in range(1, join):
            key = key << bits | np.roll(rank, -k * held)
        held *= join
        if packed:
            found = np.sort(key << place_bits | places)
            order = found & ((1 << place_bits) - 1)
            found >>= place_bits
        else:
            order = np.argsort(key)
            found = key[order]
        if held >= length:
            return order
        rank = np.empty_like(found)
        rank[order] = np.concatenate([[0], np.cumsum(found[1:] != found[:-1])])
        bits = max(1, int(rank.max()).bit_length())


def without_cut_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """``removed`` with all bytes of each UTF-8 character that has lost some."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(removed, starts), np.diff(starts, append=len(data)))


def strip_repeats(docs: DataFrame, id_col: str, text_col: str, *, common: int = COMMON,
                  whole_characters: bool = False
                  ) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with what is left of each text, and the names of the added columns.

    Removed is each byte covered by a string of 50 bytes that also starts in a document
    with a smaller id, judged on the texts as given.  Added are ``kept`` (bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs), under new names
    where ``docs`` has these already.  Null texts are empty.  A null id counts as the
    largest, and rows with equal ids leave each other alone.  The strings of an anchor are
    dealt out one by one if it has more than ``common`` marks: up to two for each chunk that
    has it, and one for every 64 places.  With ``whole_characters`` a character that a removed
    run cuts in two is missing from ``kept`` as a whole; the counts stay those of the runs.
    """
    added = {name: free_name(docs, name) for name in ("kept", "n_bytes", "n_removed", "n_spans")}
    chunk_name = free_name(docs, "chunk")
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    chunks, parts = total // CHUNK_BYTES + 1, total // PART_BYTES + 1
    chunked = docs.withColumn(chunk_name, F.pmod(F.xxhash64(id_col, text_col),
                                                 F.lit(chunks)).cast("int"))
    names = docs.columns
    id_at, text_at = names.index(id_col), names.index(text_col)

    def documents(table: pa.Table):
        ids, texts = table.column(id_at), table.column(text_at)
        for doc, text in zip(ids, texts, strict=True):
            doc = doc.as_py()
            yield _LAST if doc is None else doc, _bytes(text.as_py())

    def in_order(table: pa.Table) -> pa.Table:
        """Rows by id and text, so that a row has the same number whenever its chunk is read."""
        keys = [(doc, data.tobytes()) for doc, data in documents(table)]
        return table.take(pa.array(sorted(range(len(keys)), key=keys.__getitem__), pa.int64()))

    def find_anchors(table: pa.Table) -> pa.Table:
        found = [anchor_runs(data)[0] for _, data in documents(table)]
        codes = _by_part(np.concatenate(found), parts)
        rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
        order = np.argsort(codes, kind="stable")
        codes, rows = codes[order], rows[order]
        starts = _run_starts(codes)
        places = np.diff(starts, append=len(codes))
        # Twice for an anchor that two documents of the chunk have, and more for a common one.
        several = rows[starts] != rows[starts + places - 1]
        return _packed(np.repeat(codes[starts], 1 + several + places // _STEP),
                       table.column(chunk_name)[0].as_py())

    def _packed(codes: np.ndarray, chunk: int) -> pa.Table:
        places = (codes >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(places[1:] != places[:-1]) + 1
        groups = np.split(codes.astype("<u4"), cuts) if len(codes) else []
        firsts = places[np.concatenate([[0], cuts]).astype(int)] if len(codes) else places
        return pa.table({"part": pa.array(firsts, pa.int32()),
                         "chunk": pa.array([chunk] * len(groups), pa.int32()),
                         "anchors": pa.array([g.tobytes() for g in groups], pa.binary())})

    def find_shared(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x.as_py(), "<u4") for x in table.column("anchors")]
        codes, which, counts = np.unique(np.concatenate(lists), return_inverse=True,
                                         return_counts=True)
        marks = np.split(counts[which], np.cumsum([len(x) for x in lists])[:-1])
        few, many = [], []
        for anchors, n in zip(lists, marks, strict=True):  # each list is sorted
            starts = _run_starts(anchors)
            anchors, n = anchors[starts], n[starts]
            few.append(anchors[(n > 1) & (n <= common)].tobytes())
            many.append(anchors[n > max(1, common)].tobytes())
        return pa.table({"part": table.column("part"), "chunk": table.column("chunk"),
                         "anchors": pa.array(few, pa.binary()), "common": pa.array(many, pa.binary())})

    def cut_strings(table: pa.Table, anchors: pa.Table) -> pa.Table:
        def listed(name: str) -> np.ndarray:
            shared = [np.empty(0, np.uint64)]
            for part, codes in zip(anchors.column("part"), anchors.column(name), strict=True):
                shared.append(np.frombuffer(codes.as_py(), "<u4").astype(np.uint64)
                              | np.uint64(part.as_py() << 32))
            return np.sort(np.concatenate(shared))

        many = listed("common")
        wanted = np.sort(np.concatenate([listed("anchors"), many]))
        single: list[tuple] = []
        numbers: dict[bytes, int] = {}
        own, part, places = [], [], []
        for row, (doc, data) in enumerate(documents(in_order(table)) if len(wanted) else ()):
            codes, firsts, ends = anchor_runs(data)
            codes = _by_part(codes, parts)
            at = np.minimum(np.searchsorted(wanted, codes), len(wanted) - 1)
            use = wanted[at] == codes
            if len(many):
                often = use & (many[np.minimum(np.searchsorted(many, codes), len(many) - 1)] == codes)
                use &= ~often
                if often.any():
                    starts = np.flatnonzero(np.repeat(often, ends - firsts))
                    single.append((data, starts, string_hashes(data)[starts], doc))
            use = np.flatnonzero(use)
            if len(use):
                whole, firsts, ends = data.tobytes(), firsts[use], ends[use] + LENGTH - 1
                own.append(np.array([numbers.setdefault(whole[first:end], len(numbers)) for first, end
                                     in zip(firsts.tolist(), ends.tolist(), strict=True)]))
                part.append((codes[use] >> np.uint64(32)).astype(np.int64))
                place = np.empty(len(use), _PLACE)
                place["doc"], place["row"], place["first"] = doc, row, firsts
                places.append(place)
        rows = by_anchor(list(numbers), *map(np.concatenate, (own, part, places)),
                         table.column(chunk_name)[0].as_py()) if numbers else []
        if single:
            rows += one_by_one(single, table.column(chunk_name)[0].as_py())
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        return pa.table([pa.array(c, t) for c, t in zip(columns, _STRINGS.types, strict=True)],
                        schema=_STRINGS)

    def by_anchor(strings: list[bytes], own: np.ndarray, part: np.ndarray, places: np.ndarray,
                  chunk: int) -> list[tuple]:
        """Rows for the anchors' parts: different strings, and the places of each."""
        part_of = np.empty(len(strings), np.int64)
        part_of[own] = part  # equal strings have equal anchors
        order = np.argsort(part_of, kind="stable")
        counts = np.bincount(own)[order]
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        places = places[np.argsort(rank[own], kind="stable")]
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))[order]
        starts = _run_starts(part_of[order])
        ends = np.append(starts[1:], len(order))
        reach = np.concatenate([[0], np.cumsum(counts)])
        return [(int(part_of[order[a]]), chunk, b"".join([strings[i] for i in order[a:b].tolist()]),
                 lengths[a:b].astype("<i4").tobytes(), counts[a:b].astype("<i4").tobytes(),
                 places[reach[a]:reach[b]].tobytes())
                for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]

    def one_by_one(single: list[tuple], chunk: int) -> list[tuple]:
        """Rows for the parts above the anchors' ones: digests, smallest and largest ids."""
        texts, starts, codes, ids = zip(*single, strict=True)
        shifts = np.cumsum([0, *map(len, texts)])
        text = np.concatenate(texts)
        places, codes, least, most = distinct_strings(
            text, np.concatenate([s + shift for s, shift in zip(starts, shifts, strict=False)]),
            np.concatenate(codes), np.repeat(np.array(ids, np.int64), [len(s) for s in starts]))
        part = (codes % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order])) + 1
        digests = np.column_stack([codes, second_hashes(text, places)]).astype("<u8")
        return [(parts + int(part[at[0]]), chunk, digests[at].tobytes(), b"", b"",
                 np.stack([least[at], most[at]]).astype("<i8").tobytes())
                for at in np.split(order, cuts)]

    def find_owners(table: pa.Table) -> pa.Table:
        """Strings that a chunk has in a later document than the first of all, with that one."""
        digests = [np.frombuffer(x.as_py(), "<u8").reshape(-1, 2) for x in table.column("strings")]
        ids = [np.frombuffer(x.as_py(), "<i8").reshape(2, -1) for x in table.column("places")]
        (codes, checks), (least, most) = np.concatenate(digests).T, np.concatenate(ids, axis=1)
        order = np.lexsort((checks, codes))
        new = np.flatnonzero(np.concatenate([[True], (np.diff(codes[order]) != 0)
                                             | (np.diff(checks[order]) != 0)]))
        owner = np.empty_like(least)
        owner[order] = np.repeat(np.minimum.reduceat(least[order], new), np.diff(new, append=len(order)))
        late, start, out = owner < most, 0, []
        for chunk, digest in zip(table.column("chunk"), digests, strict=True):
            here = slice(start, start := start + len(digest))
            if late[here].any():
                out.append((chunk.as_py(), owner[here][late[here]].astype("<i8").tobytes(),
                            digest[late[here]].tobytes()))
        columns = zip(*out, strict=True) if out else [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, _SPANS.types, strict=True)],
                        schema=_SPANS)

    def find_repeats(table: pa.Table) -> pa.Table:
        if table.column("part")[0].as_py() >= parts:
            return find_owners(table)
        numbers: dict[bytes, int] = {}
        chunk, string, doc, place, first = ([] for _ in range(5))
        for row in table.to_pylist():
            ends = np.cumsum(np.frombuffer(row["lengths"], "<i4"), dtype=np.int64)
            data = row["strings"]
            own = [numbers.setdefault(data[a:b], len(numbers))
                   for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
            places = np.frombuffer(row["places"], _PLACE)
            string.append(np.repeat(own, np.frombuffer(row["counts"], "<i4")))
            chunk.append(np.full(len(places), row["chunk"]))
            doc.append(places["doc"])
            place.append(places["row"].astype(np.int64))
            first.append(places["first"].astype(np.int64))
        chunk, string, doc, place, first = map(np.concatenate, (chunk, string, doc, place, first))
        owner = np.full(len(numbers), _LAST)
        np.minimum.at(owner, string, doc)
        lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
        starts = np.cumsum(lengths + 1) - lengths - 1
        text = np.frombuffer(b"\0".join(numbers) + b"\0", np.uint8).astype(np.int64) + 1
        text[starts + lengths] = 0  # no string reaches past its end
        interval = shared_intervals(text, LENGTH)
        of_string = np.repeat(np.arange(len(numbers)), lengths + 1)
        inside = np.arange(len(text)) <= (starts + lengths - LENGTH)[of_string]
        least = np.full(len(text), _LAST)
        np.minimum.at(least, interval[inside], owner[of_string[inside]])
        taken = np.flatnonzero(inside & (least[interval] < owner[of_string]))
        # Later documents lose the whole string, and its first one what others had before.
        late = doc > owner[string]
        whole = np.stack([chunk, place, first, first + lengths[string]])[:, late]
        heads = np.flatnonzero(~late)
        by_string = heads[np.argsort(string[heads], kind="stable")]
        begin = np.searchsorted(string[by_string], of_string[taken], "left")
        count = np.searchsorted(string[by_string], of_string[taken], "right") - begin
        each = by_string[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())]
        at = first[each] + np.repeat(taken - starts[of_string[taken]], count)
        spans = np.concatenate([whole, np.stack([chunk[each], place[each], at, at + LENGTH])], axis=1)
        spans = _merged(spans[:, np.lexsort(spans[[2, 1, 0]])])
        cuts = np.flatnonzero(spans[0][1:] != spans[0][:-1]) + 1
        groups = np.split(spans, cuts, axis=1) if spans.size else []
        return pa.table({"chunk": pa.array([int(g[0, 0]) for g in groups], pa.int32()),
                         "spans": pa.array([g[1:].astype("<i8").tobytes() for g in groups],
                                           pa.binary()),
                         "strings": pa.nulls(len(groups), pa.binary())})

    def cut_repeats(table: pa.Table, found: pa.Table) -> pa.Table:
        lists, strings, firsts = [], [], [np.empty(0, np.int64)]
        for numbers, string in zip(found.column("spans"), found.column("strings"), strict=True):
            numbers = np.frombuffer(numbers.as_py(), "<i8")
            if string.is_valid:
                strings.append(string.as_py())
                firsts.append(numbers)
            else:
                lists.append(numbers.reshape(3, -1))
        owners = Owners(b"".join(strings), np.concatenate(firsts))
        spans = np.concatenate([np.empty((3, 0), np.int64), *lists], axis=1)
        spans = spans[:, np.argsort(spans[0], kind="stable")]
        out = []
        table = in_order(table)
        for row, (doc, data) in enumerate(documents(table)):
            low, high = np.searchsorted(spans[0], [row, row + 1])
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, spans[1, low:high], 1)
            np.add.at(edge, spans[2, low:high], -1)
            taken = owners.taken(data, doc)
            edge[taken] += 1
            edge[taken + LENGTH] -= 1
            removed = np.cumsum(edge) > 0
            n_spans = int((removed & ~np.concatenate([[False], removed[:-1]])).sum())
            gone = removed[:-1]
            if whole_characters and n_spans:
                gone = without_cut_characters(data, gone)
            out.append((data[~gone].tobytes(), len(data), int(removed.sum()), n_spans))
        columns = [table.column(i) for i in range(len(names))]
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.table([*columns, *(pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds,
                                                                    strict=True))],
                        names=[*names, *added.values()])

    by_chunk = chunked.groupBy(chunk_name)
    anchors = by_chunk.applyInArrow(find_anchors, "part int, chunk int, anchors binary")
    shared = anchors.groupBy("part").applyInArrow(
        find_shared, "part int, chunk int, anchors binary, common binary")
    strings = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(
        cut_strings, "part int, chunk int, strings binary, lengths binary, counts binary, "
                     "places binary")
    spans = strings.groupBy("part").applyInArrow(find_repeats,
                                                 "chunk int, spans binary, strings binary")
    kinds = (T.BinaryType(), T.LongType(), T.LongType(), T.LongType())
    schema = T.StructType([*docs.schema, *(T.StructField(name, kind) for name, kind in
                                           zip(added.values(), kinds, strict=True))])
    return by_chunk.cogroup(spans.groupBy("chunk")).applyInArrow(cut_repeats, schema), added


_STRINGS = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("strings", pa.binary()),
                      ("lengths", pa.binary()), ("counts", pa.binary()), ("places", pa.binary())])


_SPANS = pa.schema([("chunk", pa.int32()), ("spans", pa.binary()), ("strings", pa.binary())])


_PLACE = np.dtype([("doc", "<i8"), ("row", "<i4"), ("first", "<i4")])


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))


def _merged(spans: np.ndarray) -> np.ndarray:
    """Join spans (chunk, row, start, end; sorted) that overlap or touch."""
    if not spans.size:
        return spans
    _, group = np.unique(spans[:2], axis=1, return_inverse=True)
    group = group.ravel()
    # Ends grow within a document only; shifting each document apart keeps them in order.
    shift = group * (int(spans[3].max()) + 1)
    reach = np.maximum.accumulate(spans[3] + shift)
    new = np.concatenate([[True], spans[2][1:] + shift[1:] > reach[:-1]])
    last = np.append(np.flatnonzero(new)[1:] - 1, spans.shape[1] - 1)
    out = spans[:, new]
    out[3] = reach[last] - shift[last]
    return out


def remove_repeated_passages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with the passages gone that an earlier document has; columns stay as they are.

    A character that a removed run cuts in two goes as a whole.  Documents of which
    nothing is left go too; null and empty texts stay.
    """
    stripped, added = strip_repeats(docs, id_col, text_col, whole_characters=True)
    left = F.when(stripped[added["n_removed"]] == 0, stripped[text_col]).otherwise(
        stripped[added["kept"]].cast("string"))
    gone = (F.col(added["n_removed"]) > 0) & (F.col(added["n_removed"]) == F.col(added["n_bytes"]))
    return stripped.where(~gone).withColumn(text_col, left).select(*docs.columns)
