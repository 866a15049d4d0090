"""Vectorized k-mer hashing and window-minimizer selection.

A k-mer at 0-based ``pos`` is the ``k`` letters starting there. When all are
A, C, G or T (case ignored) its forward code ``f`` is the base-4 number with
A=0, C=1, G=2, T=3 and the first letter most significant, and ``r`` is the
code of its reverse complement. The strand-independent hash is

    hash = (min(f, r) * 663608943 + 12345) mod 2**30,   rev = 1 if r < f

which is one-to-one on 30 bits for ``k <= 15`` and never overflows a 64-bit
integer. A position is a minimizer when its hash equals the smallest hash of
at least one full window of ``w`` consecutive k-mers that contains it; ties
are all kept, and k-mers holding any other letter are never chosen.

The kernel works on many sequences at once: they are concatenated into one
byte buffer, each piece tagged with its segment, and every step is a NumPy
vector operation over the whole buffer. Long sequences are cut into tiles
with ``w - 1`` letters of context on the left and ``w + k - 2`` on the right,
so a tile decides exactly the positions it owns.
"""

from __future__ import annotations

import numpy as np

HASH_MULT = 663608943
HASH_ADD = 12345
HASH_MASK = (1 << 30) - 1
_NO_HASH = np.int64(1 << 62)
#: Letters of one pass, which takes about 150 bytes of memory for each.
PASS_LETTERS = 1 << 17

# Letter codes: A/a=0, C/c=1, G/g=2, T/t=3, anything else invalid (4).
_CODE = np.full(256, 4, dtype=np.int8)
for _i, _ch in enumerate("ACGT"):
    _CODE[ord(_ch)] = _i
    _CODE[ord(_ch.lower())] = _i


def check_params(k: int, w: int) -> None:
    if k % 2 == 0 or not 1 <= k <= 15:
        raise ValueError(f"k must be odd and at most 15, got {k}")
    if w < 1:
        raise ValueError(f"w must be positive, got {w}")


def kmer_hash_scalar(kmer: str) -> tuple[int, int] | None:
    """Hash and strand of one k-mer, or None when it holds a non-ACGT letter."""
    f = r = 0
    for j, ch in enumerate(kmer.upper()):
        c = "ACGT".find(ch)
        if c < 0:
            return None
        f = f * 4 + c
        r += (3 - c) << (2 * j)
    return ((min(f, r) * HASH_MULT + HASH_ADD) & HASH_MASK, 1 if r < f else 0)


def _window_codes(codes: np.ndarray, k: int):
    """Forward code, reverse-complement code and validity of every k-mer start.

    Codes of length-L windows are built by doubling: the code of two adjacent
    windows A then B is ``(A << 2|B|) | B`` and its reverse complement is
    ``(rc(B) << 2|A|) | rc(A)``; k is assembled from its binary digits, so
    the work is O(n log k) instead of O(n k).
    """
    n = codes.size
    base_bad = codes > 3
    base_f = (codes & np.int8(3)).astype(np.int64)
    base_r = np.int64(3) - base_f
    # Powers of two: windows of length 1, 2, 4, ... up to k.
    levels = [(1, base_f, base_r, base_bad)]
    length = 1
    while length * 2 <= k:
        _, f, r, bad = levels[-1]
        m = f.size - length
        levels.append((length * 2,
                       (f[:m] << (2 * length)) | f[length:length + m],
                       (r[length:length + m] << (2 * length)) | r[:m],
                       bad[:m] | bad[length:length + m]))
        length *= 2
    m = n - k + 1
    f = np.zeros(m, dtype=np.int64)
    r = np.zeros(m, dtype=np.int64)
    bad = np.zeros(m, dtype=bool)
    off = 0
    for size, lf, lr, lb in reversed(levels):
        if off + size > k:
            continue
        f = (f << (2 * size)) | lf[off:off + m]
        r = r | (lr[off:off + m] << (2 * off))
        bad |= lb[off:off + m]
        off += size
    return f, r, ~bad


def _sliding(a: np.ndarray, w: int, op, size: int) -> np.ndarray:
    """``op`` (np.minimum or np.maximum) over windows ``a[i:i+w]`` for the
    first ``size`` starts, by doubling with one overlapping final step."""
    cur, length = a, 1
    while length * 2 <= w:
        cur = op(cur[:-length], cur[length:]) if cur.size > length else cur[:0]
        length *= 2
    if length == w:
        return cur[:size].copy()
    return op(cur[:size], cur[w - length:w - length + size])


def minimizers_of_pieces(buf: np.ndarray, seg_start: np.ndarray, seg_len: np.ndarray,
                         own_lo: np.ndarray, own_hi: np.ndarray, k: int, w: int):
    """Minimizers of many sequence pieces laid end to end in ``buf``.

    ``buf`` holds letters as uint8. Piece ``s`` occupies
    ``buf[seg_start[s]:seg_start[s] + seg_len[s]]``; only positions in
    ``[own_lo[s], own_hi[s])`` (offsets within the piece) are reported.
    Returns ``(piece, offset, hash, rev)`` arrays.
    """
    n = buf.size
    empty = (np.zeros(0, np.int64),) * 4
    if n < k:
        return empty
    codes = _CODE[buf]
    seg = np.repeat(np.arange(seg_start.size, dtype=np.int64), seg_len)
    f, r, valid = _window_codes(codes, k)
    m = f.size
    # A k-mer must lie inside one piece.
    valid &= seg[:m] == seg[k - 1:k - 1 + m]
    h = np.where(valid, ((np.minimum(f, r) * HASH_MULT + HASH_ADD) & HASH_MASK), _NO_HASH)
    rev = (r < f).astype(np.int64)
    nwin = m - w + 1
    if nwin <= 0:
        return empty
    wm = _sliding(h, w, np.minimum, nwin)
    # A window counts only when all its k-mers lie inside one piece and it has a hash.
    last_letter = np.arange(nwin, dtype=np.int64) + (w - 1) + (k - 1)
    win_ok = (seg[:nwin] == seg[last_letter]) & (wm < _NO_HASH)
    wm = np.where(win_ok, wm, -1)
    # Largest window minimum among the windows containing each k-mer start.
    padded = np.concatenate([np.full(w - 1, -1, np.int64), wm, np.full(w - 1, -1, np.int64)])
    best = _sliding(padded, w, np.maximum, m)
    keep = valid & (h == best)
    idx = np.nonzero(keep)[0]
    piece = seg[idx]
    off = idx - seg_start[piece]
    inside = (off >= own_lo[piece]) & (off < own_hi[piece])
    idx, piece, off = idx[inside], piece[inside], off[inside]
    return piece, off, h[idx], rev[idx]


def tile_plan(lengths: np.ndarray, k: int, w: int, tile: int):
    """Cut sequences of the given lengths into tiles with minimizer context.

    Returns per tile: sequence index, piece start and end within the
    sequence, and the owned range within the piece.
    """
    left, right = w - 1, w + k - 2
    counts = np.maximum(1, -(-lengths // tile))
    seq = np.repeat(np.arange(lengths.size), counts)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    t = np.arange(seq.size) - first[seq]
    own_start = t * tile
    own_end = np.minimum(own_start + tile, lengths[seq])
    lo = np.maximum(0, own_start - left)
    hi = np.minimum(lengths[seq], own_end + right)
    return seq, lo, hi, own_start - lo, own_end - lo


def minimizers_of_strings(seqs: list, k: int, w: int, tile: int = PASS_LETTERS,
                          max_letters: int = PASS_LETTERS):
    """Minimizers of a list of strings (None allowed), in bounded working memory.

    Yields ``(seq_index, pos, hash, rev)`` array tuples, one per pass over at
    most about ``max_letters`` letters.
    """
    check_params(k, w)
    lengths = np.array([0 if s is None else len(s) for s in seqs], dtype=np.int64)
    eligible = np.nonzero(lengths >= k + w - 1)[0]
    if eligible.size == 0:
        return
    sidx, lo, hi, olo, ohi = tile_plan(lengths[eligible], k, w, tile)
    sidx = eligible[sidx]
    plen = hi - lo
    start = 0
    while start < sidx.size:
        stop, total = start, 0
        while stop < sidx.size and (stop == start or total + plen[stop] <= max_letters):
            total += plen[stop]
            stop += 1
        parts = []
        for t in range(start, stop):
            s = seqs[sidx[t]]
            parts.append(s[lo[t]:hi[t]].encode("ascii", "replace"))
        buf = np.frombuffer(b"".join(parts), dtype=np.uint8)
        seg_len = plen[start:stop]
        seg_start = np.concatenate([[0], np.cumsum(seg_len)[:-1]]).astype(np.int64)
        piece, off, h, rv = minimizers_of_pieces(
            buf, seg_start, seg_len, olo[start:stop], ohi[start:stop], k, w)
        gpiece = piece + start
        yield sidx[gpiece], lo[gpiece] + off, h, rv
        start = stop


def brute_force_minimizers(seq: str, k: int, w: int):
    """Reference definition, one window at a time; used to check the kernel."""
    n = len(seq) - k + 1
    hashes = [kmer_hash_scalar(seq[i:i + k]) for i in range(max(n, 0))]
    kept = set()
    for s in range(0, n - w + 1):
        hs = [hashes[i][0] for i in range(s, s + w) if hashes[i] is not None]
        if not hs:
            continue
        lo = min(hs)
        for i in range(s, s + w):
            if hashes[i] is not None and hashes[i][0] == lo:
                kept.add(i)
    return [(i, hashes[i][0], hashes[i][1]) for i in sorted(kept)]
