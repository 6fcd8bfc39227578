"""Jobs whose workers cannot import the library."""

from __future__ import annotations

import os
import subprocess
import sys

import marketpulse

SCRIPT = """
import os, sys
sys.path.insert(0, sys.argv[1])  # for this process only
from marketpulse.llm import language_id, piece_encoding, token_counts, toxicity
from marketpulse.session import build_session

spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "2"})

def imports(batches):
    import importlib.util
    for batch in batches:
        yield batch.slice(0, 1) if importlib.util.find_spec("marketpulse") else batch.slice(0, 0)

assert spark.range(1).mapInArrow(imports, "id long").count() == 0, "workers can import the library"
rows = [(i, text, lang) for i in range(0, 40, 2) for i, text, lang in ((i, "the cat sat on the mat", "en"), (i + 1, "der Hund und die Katze", "de"))]
docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
labels = docs.selectExpr("doc_id", "int(lang = 'de') toxic")
vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
for found in (language_id.drop_unknown_languages(docs), token_counts.token_counts(docs, vocabulary), toxicity.scored(docs, toxicity.learn(docs, labels)),
              piece_encoding.round_trip_digests(docs, piece_encoding.read_vocabulary(vocabulary))):
    assert len(found.collect()) == 40
"""


def test_workers_without_the_library(tmp_path):
    script, root = tmp_path / "job.py", os.path.dirname(os.path.dirname(marketpulse.__file__))
    script.write_text(SCRIPT)
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script), root], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
