import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

# Odd texts, made up for the tests: nothing, white space, control characters, very long runs.
ODD_TEXTS = [None, "", " ", "\n\n \t", "é漢🙂 \x00 x", "a" * 30_000, " " * 5_000, "<s> </s> <\\s> [INST]", "don't  stop\n\n now"]
