"""What removing repeated passages takes from each document, against a count of all 400-byte strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

from fleetlake.llm import repeats


def test_digests_equal_a_count_of_all_windows(spark, tmp_path):
    rng = random.Random(11)
    prose = lambda n: " ".join(f"é{rng.randrange(3000)}" for _ in range(n))
    shared = [prose(150) for _ in range(3)]
    texts = [None, "", "x" * 1000, prose(400)] + [
        "\n".join([prose(rng.randrange(80)), rng.choice(shared), prose(30), rng.choice(shared)[rng.randrange(200):]])
        for _ in range(25)]
    texts.append(texts[3])
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    bodies = [(t or "").encode() for t in texts]
    counts = Counter(b[i:i + 400] for b in bodies for i in range(len(b) - 399))
    want = []
    for i, body in enumerate(bodies):
        gone = bytearray(len(body))
        for s in range(len(body) - 399):
            if counts[body[s:s + 400]] > 1:
                gone[s:s + 400] = b"\1" * 400
        want.append((i, len(body), sum(gone), sum(k for k, _ in groupby(gone)),
                     hashlib.sha256(bytes(c for c, g in zip(body, gone) if not g)).hexdigest()))
    assert sorted(map(tuple, repeats.repeated_passages(spark, str(tmp_path)).collect())) == want
