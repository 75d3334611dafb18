"""Release unused memory to the operating system.

Allocators retain freed memory, and Spark reuses Python workers across jobs. Without an explicit
release, every process would stay at its peak memory usage for the rest of the application.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, releasing unused worker memory at the end of each task."""

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply_and_release, schema)


def release_memory() -> None:
    """Release this process's unused memory from the Arrow pool and, where supported, the C allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def release_plans(spark: SparkSession) -> None:
    """Release driver memory still held by completed steps."""
    # Spark drops a completed step's broadcasts only after both Python and the JVM garbage-collect its plan.
    gc.collect()
    release_memory()
    spark._jvm.System.gc()
    trim_native_heap(spark)


def trim_native_heap(spark: SparkSession) -> bool:
    """Ask the JVM to release freed native memory, such as JIT compiler working memory.
    Return whether it succeeded; the command is only available in newer JVMs on Linux.
    """
    jvm = spark._jvm
    invoke_args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # Use reflection on the interface because Py4J cannot access the implementing class.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )
    except Py4JJavaError:
        return False
    return True
