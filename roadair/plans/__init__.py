"""Jobs: the layered pipeline and the reports, each a function of a session and a data folder."""
