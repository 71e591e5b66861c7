"""Item costs under discrete and process costing: unit costs, file imports, copies and roll-ups."""
