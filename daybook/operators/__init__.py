"""DataFrame transformations shared by the loads, controls and reports."""
