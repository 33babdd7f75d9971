"""Sample different subword segmentations of a text, without replacement.

All segmentations of a text form a lattice.  A segmentation's log-weight is the
sum of its pieces' weights, ``-log(rank)`` by the order in which the model's
merges were learned, so frequent pieces are likely.  With a Gumbel noise added
to every segmentation's log-probability, the ``k`` largest are a sample of
``k`` different ones.  They are found by best-first search without listing the
rest: the best value in any part of the lattice is itself a Gumbel draw around
that part's total log-probability, and can be drawn before the part is opened.

Pieces never go on past a blank, so the lattice is a chain of small ones, one
per word.  These are built once per distinct word.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
CACHED_WORDS = 250_000
_UNIT = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_PRIME = np.uint64(0x100000001B3)
_STEP = np.uint64(0x9E3779B97F4A7C15)

_lattices: dict[str, "Lattices"] = {}


def _scrambled(x: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _mixed(*parts: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of the given integers."""
    x = np.zeros(1, np.uint64)
    for part in parts:
        x = _scrambled((x ^ np.asarray(part).astype(np.uint64)) * _STEP)
    return x


def _uniform(hashes: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit hashes."""
    return ((hashes >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52


def _extended(have: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``have`` with ``more`` put after its first ``used`` entries; it doubles when full."""
    if used + len(more) > len(have):
        have = np.concatenate([have[:used], np.empty(used + len(more), have.dtype)])
    have[used:used + len(more)] = more
    return have


class Lattices:
    """Piece lattices of words: nodes are places between characters, edges are pieces.

    Edges of a node lie together, with the running total of their probabilities
    given that the path is at the node.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = [b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).encode() for i in ids]
        self.byte_ids = np.zeros(256, np.int64)
        for i in ids:
            if model.is_byte(i):
                byte = int(model.id_to_piece(i)[1:-1], 16)
                self.byte_ids[byte], pieces[i] = i, bytes([byte])
        pieces = [p.replace(BLANK.encode(), b" ") for p in pieces]
        # All pieces' bytes in a row, with each piece's length and where it begins.
        self.spelled = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_length = np.array([len(p) for p in pieces])
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        # Merges score minus their rank; unused pieces score far below all of them.
        usable = {model.id_to_piece(i): (i, max(-np.log(2 - model.get_score(i)), -12.0)) for i in plain
                  if model.get_score(i) > -1e8 or not model.id_to_piece(i).strip(BLANK)}
        # For each length the pieces' beginnings: hash, piece id (-1: no piece), weight, whether longer ones exist.
        self.by_length: list[tuple[np.ndarray, ...]] = []
        for length in range(1, max(map(len, usable)) + 1):
            longer = {p[:length] for p in usable if len(p) > length}
            own = sorted(longer.union(p for p in usable if len(p) == length))
            keys = np.zeros(len(own), np.uint64)
            for column in self._points("".join(own)).reshape(-1, length).T:
                keys = keys * _PRIME + column + np.uint64(1)
            order = np.argsort(keys)
            found = [usable.get(p, (-1, 0.0)) for p in own]
            self.by_length.append((keys[order], np.array([i for i, _ in found])[order],
                                   np.array([w for _, w in found])[order], np.array([p in longer for p in own])[order]))
        self.byte_weight = -14.0
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.n_nodes = self.n_edges = 0
        self.first, self.edge_to, self.edge_id = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
        self.log_prob, self.running = np.empty(0), np.empty(0)

    @staticmethod
    def _points(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)

    def add(self, words: list[str]) -> None:
        """Build the lattices of new words; a word's first node is ``known[word]``, its last has no edges."""
        lengths = np.array([len(w) for w in words])
        text = "".join(words)
        word_of = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(text))
        node = place + word_of  # each word has one more node than characters
        end = np.cumsum(lengths)[word_of]
        room = end - place
        points = self._points(text)
        sources, targets, ids, weights = [], [], [], []
        at, mixed, lone = place, np.zeros(len(text), np.uint64), place
        for length, (keys, piece_ids, piece_weights, goes_on) in enumerate(self.by_length, 1):
            inside = room[at] >= length  # only pieces that end within their word
            at = at[inside]
            mixed = mixed[inside] * _PRIME + points[at + length - 1] + np.uint64(1)
            found = np.searchsorted(keys, mixed).clip(max=len(keys) - 1)
            begun = keys[found] == mixed
            whole = begun & (piece_ids[found] >= 0)
            if length == 1:
                lone = at[~whole]
            start = node[at[whole]]
            sources.append(start)
            targets.append(start + length)
            ids.append(piece_ids[found[whole]])
            weights.append(piece_weights[found[whole]])
            begun &= goes_on[found]
            at, mixed = at[begun], mixed[begun]
        points = points[lone].astype(np.int64)
        sources.append(node[lone])
        targets.append(node[lone] + 1)
        ids.append(np.where(points < 128, self.byte_ids[points % 128], -1 - points))  # spelled in bytes
        weights.append(self.byte_weight * (1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)))
        # Long pieces are the likeliest, so a draw finds its edge soonest if they come first.
        source, target, piece, weight = (np.concatenate(x[::-1]) for x in (sources, targets, ids, weights))

        n_nodes = len(text) + len(words)
        to_end = np.zeros(n_nodes, np.int64)
        to_end[node] = end - place
        order = np.argsort(source, kind="stable")
        source, target, piece, weight = source[order], target[order], piece[order], weight[order]
        below = np.zeros(n_nodes)  # log of the summed weights of all ways from a node to its word's end
        level = to_end[source]
        by_level = np.argsort(level.astype(np.min_scalar_type(int(lengths.max()))), kind="stable")
        cuts = np.flatnonzero(np.r_[True, np.diff(level[by_level]) > 0, True])
        for a, b in zip(cuts, cuts[1:]):
            some = by_level[a:b]
            starts = np.flatnonzero(np.r_[True, np.diff(source[some]) > 0])
            below[source[some[starts]]] = np.logaddexp.reduceat(weight[some] + below[target[some]], starts)
        log_prob = weight + below[target] - below[source]
        log_prob[np.abs(log_prob) < 1e-12] = 0  # the only edge of its node
        total = np.cumsum(np.exp(log_prob))
        first = np.searchsorted(source, np.arange(n_nodes))
        before = np.concatenate(([0.0], total))[first]
        running = total - before[source]
        last = np.flatnonzero(np.r_[np.diff(source) > 0, True])
        running[last] = 2.0

        nodes, edges = self.n_nodes, self.n_edges
        starts = np.cumsum(lengths + 1) - lengths - 1
        self.known.update(zip(words, (starts + nodes).tolist()))
        self.first = _extended(self.first, nodes, np.where(to_end > 0, first + edges, -1))
        self.edge_to = _extended(self.edge_to, edges, target + nodes)
        self.edge_id = _extended(self.edge_id, edges, piece)
        self.log_prob = _extended(self.log_prob, edges, log_prob)
        self.running = _extended(self.running, edges, running)
        self.n_nodes, self.n_edges = nodes + n_nodes, edges + len(piece)

    def nodes_of(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The first lattice node of every word of every text."""
        new = list(set().union(*texts).difference(self.known)) if texts else []
        if len(self.known) + len(new) > CACHED_WORDS:
            self.clear()
            new = list(set().union(*texts))
        if new:
            self.add(new)
        return [np.fromiter(map(self.known.__getitem__, t), np.int64, len(t)) for t in texts]

    def walk(self, node: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each node to its word's end, given a hash for each.

        Returns the edges of all paths, one path after the other, and where
        each path begins, with the end of the last.
        """
        who, lengths = np.arange(len(node)), np.zeros(len(node), np.int64)
        steps = []
        while True:
            edge = self.first[node]
            live = np.flatnonzero(edge >= 0)
            who, edge, noise = who[live], edge[live], noise[live] + _STEP
            if not len(who):
                break
            u = _uniform(_scrambled(noise))
            late = np.flatnonzero(self.running[edge] < u)
            while len(late):
                edge[late] += 1
                late = late[self.running[edge[late]] < u[late]]
            steps.append((who, edge))
            lengths[who] = len(steps)
            node = self.edge_to[edge]
        begins = np.concatenate(([0], np.cumsum(lengths)))
        path = np.empty(begins[-1], np.int64)
        for step, (who, edge) in enumerate(steps):
            path[begins[who] + step] = edge
        return path, begins

    def ids_of(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids of a path, characters without a piece spelled in bytes."""
        ids = self.edge_id[edges]
        spelled = np.flatnonzero(ids < 0)
        if not len(spelled):
            return ids
        out, last = [], 0
        for k in spelled:
            data = chr(-1 - ids[k]).encode("utf-8", "surrogatepass")
            out += [ids[last:k], self.byte_ids[list(data)]]
            last = k + 1
        return np.concatenate([*out, ids[last:]])

    def decode(self, ids: np.ndarray) -> str:
        """The text that piece ids stand for."""
        lengths = self.piece_length[ids]
        ends = np.cumsum(lengths)
        at = np.repeat(self.piece_start[ids] - ends + lengths, lengths)
        at += np.arange(len(at))
        return self.spelled[at].tobytes().decode("utf-8", "replace").removeprefix(" ")


def units(text: str) -> list[str]:
    """A text's words, each with the blanks before it, as the model sees them."""
    return _UNIT.findall(BLANK + text.replace(" ", BLANK)) if text else []


def _cut_gumbel(log_mass: float, most: float, u: float) -> float:
    """The largest of Gumbel draws with this total log-mass, given that it is at most ``most``."""
    return float(log_mass - np.logaddexp(log_mass - most, np.log(-np.log(u))))


def search_noise(keys: np.ndarray, seed: int, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``search`` draws from, a row for each text: numbers in (0, 1), and a hash for every path after the first."""
    keys = keys[:, None]
    return (_uniform(_mixed(keys, seed, 1 << 41, np.arange(8 * samples))),
            _mixed(keys, seed, np.arange(1, samples), 1 << 42))


def search(lattices: Lattices, drawn: list[tuple[np.ndarray, np.ndarray]], numbers: np.ndarray, hashes: np.ndarray):
    """Best-first search for as many different segmentations as there are paths ``drawn``.

    ``drawn`` holds independent paths through all words of one text, and where
    each word begins in them.  The first is the best segmentation.  All others
    leave it at some step; those that do so within a stretch of steps form one
    part of the lattice.  The part with the best value is opened at a step and
    an edge drawn by their shares, the path goes on freely from there, and
    what is left of the part is cut into smaller ones.  Returns the edges and
    log-probability of each segmentation, and the value of the next best one.
    ``numbers`` and ``hashes`` are the text's rows of ``search_noise``.
    """
    noise = iter(numbers.tolist())
    value = float(-np.log(-np.log(next(noise))))
    found: list[tuple[np.ndarray, float]] = []
    logs: list[tuple[np.ndarray, np.ndarray]] = []  # of each path: log-probability before each step, words' first steps
    parts: list[tuple[float, int, int, int, tuple[int, ...]]] = []  # minus value, path, its steps, edges used up there

    def offer(path: int, start: int, end: int, used: tuple[int, ...] = ()) -> None:
        before = logs[path][0]
        if used:
            left = [e for e in _edges_at(lattices, used[0]) if e not in used]
            mass = before[start] + np.logaddexp.reduce(lattices.log_prob[left]) if left else -np.inf
        else:
            share = -np.expm1(before[end] - before[start])
            mass = before[start] + np.log(share) if share > 0 else -np.inf
        if mass > -np.inf:
            heapq.heappush(parts, (-_cut_gumbel(mass, value, next(noise)), path, start, end, used))

    edges, words = drawn[0]
    free_from = 0
    while True:
        before = np.concatenate(([0.0], np.cumsum(lattices.log_prob[edges])))
        found.append((edges, float(before[-1])))
        logs.append((before, words))
        offer(len(found) - 1, free_from, len(edges))
        if len(found) == len(drawn) or not parts:
            return found, -parts[0][0] if parts else -np.inf
        value, path, start, end, used = heapq.heappop(parts)
        value = -value
        old, (before, words) = found[path][0], logs[path]
        step = start
        if not used:
            fall = before[start] - before[start + 1:end + 1]
            wanted = -np.log1p(next(noise) * np.expm1(-fall[-1]))
            step += int(np.searchsorted(fall, min(wanted, np.nextafter(fall[-1], 0)), side="right"))
            offer(path, start, step)
            offer(path, step + 1, end)
            used = (int(old[step]),)
        left = [e for e in _edges_at(lattices, used[0]) if e not in used]
        share = np.cumsum(np.exp(lattices.log_prob[left]))
        pick = left[min(int(np.searchsorted(share, next(noise) * share[-1])), len(left) - 1)]
        offer(path, step, step + 1, (*used, pick))
        word = int(np.searchsorted(words, step, side="right"))  # the first word after the step
        tail, _ = lattices.walk(lattices.edge_to[[pick]], hashes[len(found) - 1:len(found)])
        later, later_words = drawn[len(found)]
        edges = np.concatenate([old[:step], [pick], tail, later[later_words[word]:]])
        words = np.concatenate([words[:word], later_words[word:] + (step + 1 + len(tail) - later_words[word])])
        free_from = step + 1


def _edges_at(lattices: Lattices, edge: int) -> range:
    """All edges that leave the same node as ``edge``."""
    low = high = edge
    while low > 0 and lattices.running[low - 1] < 1.5:
        low -= 1
    while lattices.running[high] < 1.5:
        high += 1
    return range(low, high + 1)


SEGMENTATIONS = "doc_id long, sample int, ids binary, log_prob double, inclusion double, round_trip boolean"


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = 2, seed: int = 0) -> DataFrame:
    """Up to ``samples`` different segmentations of every text; see ``SEGMENTATIONS``.

    ``ids`` are little-endian 32-bit piece ids.  ``inclusion`` is the
    log-probability that a segmentation is among the samples, given the
    threshold found.  ``round_trip`` tells whether the ids decode to the text.
    The draw depends only on ``seed`` and ``doc_id``.  Texts with fewer
    segmentations have fewer rows; a null or empty text has one, without ids.
    Only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _lattices:
            _lattices[model_file] = Lattices(model_file)
        own = _lattices[model_file]
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                yield _sampled(own, part["doc_id"].to_pylist(), part["text"].to_pylist(), samples, seed)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SEGMENTATIONS)


def _sampled(own: Lattices, doc_ids: list, texts: list, samples: int, seed: int) -> pa.RecordBatch:
    texts = [t or "" for t in texts]
    nodes = own.nodes_of([units(t) for t in texts])
    lengths = np.array([len(x) for x in nodes])
    keys = np.array([(d or 0) % (1 << 63) for d in doc_ids], np.int64)
    flat, starts = np.concatenate(nodes), np.concatenate(([0], np.cumsum(lengths)))
    word = (np.arange(len(flat)) - np.repeat(starts[:-1], lengths)).astype(np.uint64) * _STEP
    drawn = [own.walk(flat, _scrambled(np.repeat(_mixed(keys, seed, k), lengths) + word)) for k in range(samples)]
    numbers, hashes = search_noise(keys, seed, samples)
    rows = []
    for d, (doc_id, text) in enumerate(zip(doc_ids, texts)):
        if not text:
            rows.append((doc_id, 0, b"", 0.0, 0.0, True))
            continue
        paths = []
        for path, begins in drawn:
            words = begins[starts[d]:starts[d + 1] + 1]
            paths.append((path[words[0]:words[-1]], words - words[0]))
        found, threshold = search(own, paths, numbers[d], hashes[d])
        for k, (edges, log_prob) in enumerate(found):
            ids = own.ids_of(edges)
            inclusion = float(np.log(-np.expm1(-np.exp(log_prob - threshold)))) if log_prob - threshold > -30 \
                else log_prob - threshold
            rows.append((doc_id, k, ids.astype("<u4").tobytes(), log_prob, inclusion,
                         own.decode(ids) == text.replace(BLANK, " ")))
    types = [pa.int64(), pa.int32(), pa.binary(), pa.float64(), pa.float64(), pa.bool_()]
    names = ["doc_id", "sample", "ids", "log_prob", "inclusion", "round_trip"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
