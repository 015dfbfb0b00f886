"""Task code is pickled by value, so executors do not need the package installed."""

import pickletools

from pyspark import SparkContext
from pyspark.serializers import CloudPickleSerializer

from tests.llm.corpus import BENCHMARK_ITEM, make_corpus, table
from tidemark.llm import language, pii
from tidemark.llm.decontamination import find_leaks
from tidemark.llm.segment_crf import SegmentCRF


def imported_modules(payload):
    """Yield the modules that unpickling would import. Each is pushed just before a global's name."""
    memo, stack = [], []
    for opcode, argument, _ in pickletools.genops(payload):
        if opcode.name == "STACK_GLOBAL":
            yield stack[-2]
        if opcode.name == "MEMOIZE":
            memo.append(stack[-1])
        elif opcode.name != "FRAME":
            stack.append(memo[argument] if opcode.name.endswith("BINGET") else argument)


def test_model_classes_are_pickled_by_value(spark, monkeypatch):
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def capture_dumps(serializer, command):
        payloads.append(original_dumps(serializer, command))
        return payloads[-1]

    def broadcast_bytes_only(context, value, original_broadcast=SparkContext.broadcast):
        assert isinstance(value, bytes)
        return original_broadcast(context, value)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", capture_dumps)
    monkeypatch.setattr(SparkContext, "broadcast", broadcast_bytes_only)
    docs_df = make_corpus(spark, [BENCHMARK_ITEM])
    find_leaks(
        docs_df, table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    )
    pii.find_personal_data(docs_df, pii.Tagger(SegmentCRF.fit([], 2), ["a", "b"]))
    language.identify_language(
        docs_df, language.LanguageModel([], None, None, None, None)
    )
    modules = {
        module.split(".")[0]
        for payload in payloads
        for module in imported_modules(payload)
    }
    assert "numpy" in modules and "tidemark" not in modules
