"""Ship flowlens functions to Python workers by value.

Operators that run Python on executors (Arrow batch functions, stateful
stream functions, custom writers) refer to functions of this package.  By
default those are pickled by reference, which needs flowlens installed on
every executor.  Registering the package for pickling by value sends the
function code with the task instead, so a job runs wherever the driver runs
(``--py-files`` or an installed wheel work too).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_by_value() -> None:
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["flowlens"])
        _done = True
