"""Jobs that write need no settings in a local session."""

import subprocess
import sys

CODE = """
from tablescope.session import build_session, materialize, shared_folder
spark = build_session("local[1]")
folder = shared_folder(spark)
assert materialize(spark.range(3)).count() == 3 and shared_folder(spark) == folder
print("done")
"""


def test_a_fresh_local_session_gets_a_shared_folder():
    assert subprocess.run([sys.executable, "-c", CODE], capture_output=True, text=True).stdout.strip().endswith("done")
