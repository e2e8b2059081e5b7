"""``python -m login_watch``: see ``login_watch.cli``."""

from login_watch.cli import main

main()
