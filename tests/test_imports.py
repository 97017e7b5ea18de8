import importlib
import pkgutil
import subprocess
import sys

import fleetlake


def test_every_module_imports_without_a_session():
    """Importing the library must not need a running Spark session."""
    names = [m.name for m in pkgutil.walk_packages(fleetlake.__path__, "fleetlake.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    subprocess.run([sys.executable, "-c", code], check=True)
    assert len(names) > 20 and all(importlib.util.find_spec(n) for n in names)
