"""Recursive file listings. Filtering runs in the JVM, so only the few matching entries are transferred to Python."""

from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject, get_java_class
from pyspark.sql import SparkSession

from creditloom.storage import files


class FileInfo(NamedTuple):
    path: str
    modified_millis: int


class SkippedFiles(NamedTuple):
    """Files Spark skips: `hidden` (file or folder name starts with `_` or `.`) and `empty` (zero bytes, not hidden)."""

    hidden: set[FileInfo]
    empty: set[FileInfo]


def _levels(spark: SparkSession, pattern: str) -> Iterator[JavaObject]:
    """Yield one `FileStatus` list per directory level, for the paths matching `pattern` and their descendants."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    iterator_utils = spark._jvm.org.apache.commons.collections4.IteratorUtils
    file_system = hadoop.Path(pattern).getFileSystem(spark._jsc.hadoopConfiguration())
    while statuses := iterator_utils.toList(
        iterator_utils.getIterator(file_system.globStatus(hadoop.Path(pattern)))
    ):
        yield statuses
        if not _filter_by_property(spark, statuses, "isDirectory", "true"):
            return
        pattern += "/*"


def _property_transformer(spark: SparkSession, getter: str) -> JavaObject:
    """Build a Java `Transformer` that calls `getter` on a `FileStatus`."""
    commons = spark._jvm.org.apache.commons.collections4
    invoke = spark._jvm.java.lang.invoke
    method = get_java_class(spark._jvm.org.apache.hadoop.fs.FileStatus).getMethod(
        getter, None
    )
    handle = invoke.MethodHandles.publicLookup().unreflect(method)
    return invoke.MethodHandleProxies.asInterfaceInstance(
        get_java_class(commons.Transformer), handle
    )


def _string_transformer(spark: SparkSession, getter: str) -> JavaObject:
    transformer_utils = spark._jvm.org.apache.commons.collections4.TransformerUtils
    return transformer_utils.chainedTransformer(
        [
            _property_transformer(spark, getter),
            transformer_utils.stringValueTransformer(),
        ]
    )


def _filter_by_property(
    spark: SparkSession, statuses: JavaObject, getter: str, text: str
) -> JavaObject:
    commons = spark._jvm.org.apache.commons.collections4
    is_equal = commons.PredicateUtils.equalPredicate(text)
    predicate = commons.PredicateUtils.transformedPredicate(
        _string_transformer(spark, getter), is_equal
    )
    return commons.ListUtils.select(statuses, predicate)


def _filter_by_name(
    spark: SparkSession, statuses: JavaObject, names: str
) -> JavaObject:
    commons = spark._jvm.org.apache.commons.collections4
    invoke = spark._jvm.java.lang.invoke
    hadoop = spark._jvm.org.apache.hadoop.fs
    (accept_method,) = get_java_class(hadoop.PathFilter).getMethods()
    handle = (
        invoke.MethodHandles.publicLookup()
        .unreflect(accept_method)
        .bindTo(hadoop.GlobFilter(names))
    )
    matches_glob = invoke.MethodHandleProxies.asInterfaceInstance(
        get_java_class(commons.Predicate), handle
    )
    predicate = commons.PredicateUtils.transformedPredicate(
        _property_transformer(spark, "getPath"), matches_glob
    )
    return commons.ListUtils.select(statuses, predicate)


def _to_file_info(status: JavaObject) -> FileInfo:
    return FileInfo(status.getPath().toString(), status.getModificationTime())


def list_skipped_files(spark: SparkSession, pattern: str) -> SkippedFiles:
    """Find the hidden and empty files that Spark's readers skip, using one listing for both."""
    hidden, empty = set(), set()
    for statuses in _levels(spark, pattern):
        empty.update(
            map(
                _to_file_info,
                _filter_by_property(
                    spark,
                    _filter_by_property(spark, statuses, "getLen", "0"),
                    "isFile",
                    "true",
                ),
            )
        )
        for path, _ in map(_to_file_info, _filter_by_name(spark, statuses, "[_.]*")):
            # Spark treats a `_`-prefixed name containing `=` as a partition directory rather than as hidden.
            if (name := path.rpartition("/")[2]).startswith(".") or "=" not in name:
                for hidden_statuses in _levels(spark, files.literal(path)):
                    hidden.update(
                        map(
                            _to_file_info,
                            _filter_by_property(
                                spark, hidden_statuses, "isFile", "true"
                            ),
                        )
                    )
    return SkippedFiles(hidden, empty - hidden)


def listing_fingerprint(spark: SparkSession, pattern: str) -> list[list[int]]:
    """Return a file count and three hashes per directory level, to detect added, removed or rewritten files."""
    collect = spark._jvm.org.apache.commons.collections4.CollectionUtils.collect
    fingerprint = []
    for statuses in _levels(spark, pattern):
        file_statuses = _filter_by_property(spark, statuses, "isFile", "true")
        getters = ("getPath", "getLen", "getModificationTime")
        fingerprint.append(
            [
                len(file_statuses),
                *(
                    collect(
                        file_statuses, _string_transformer(spark, getter)
                    ).hashCode()
                    for getter in getters
                ),
            ]
        )
    return fingerprint
