"""Readers and file sinks: master table, event log, messages, click files, results store, exports."""
