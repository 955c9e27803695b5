"""Output sinks: catalog namespaces, relational databases and folders."""
