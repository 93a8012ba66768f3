"""Read a DataFrame's formatted physical plan."""

import contextlib
import io


def formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def count_nodes(plan: str, name: str) -> int:
    """Operator lines of the formatted plan's tree whose node is ``name``."""
    tree = plan.split("\n\n\n")[0]
    return sum(1 for line in tree.splitlines() if name in line)
