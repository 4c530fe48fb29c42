"""The CLI: ``cabmeter <job> <paths> [options]`` and ``cabmeter stream <job> <topic> <paths> [options]``."""

from cabmeter.cli.commands import main

__all__ = ["main"]
