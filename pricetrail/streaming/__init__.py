"""Structured Streaming jobs that keep reports current as ledger rows or
export files arrive.  Every job keeps its progress in a checkpoint folder, so
a restart resumes where it stopped; a replayed micro-batch replaces what it
wrote before."""
