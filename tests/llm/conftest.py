import subprocess
import sys

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

_UNPICKLE_SCRIPT = """
import pickle, sys
sys.modules["epitally"] = None
while sys.stdin.buffer.peek():
    pickle.load(sys.stdin.buffer)
"""


@pytest.fixture(scope="module", autouse=True)
def tasks_need_no_copy_of_the_package():
    """Check that all code shipped to executors can be unpickled without importing ``epitally``."""
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def recording_dumps(serializer, obj):
        payload = original_dumps(serializer, obj)
        # Large closures are wrapped in a broadcast, whose handle only a Spark worker can unpickle.
        if not isinstance(obj, Broadcast):
            payloads.append(payload)
        return payload

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", recording_dumps)
        yield
    subprocess.run(
        [sys.executable, "-c", _UNPICKLE_SCRIPT],
        input=b"".join(set(payloads)),
        check=True,
    )
