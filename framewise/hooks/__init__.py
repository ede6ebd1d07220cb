"""Pre- and post-processing hooks that catalog entries name by dotted path."""
