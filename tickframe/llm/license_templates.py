"""Standard notice templates for common public licences."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.schemas import STRING, struct_of
from tickframe.session import create_local_df

# Templates in a licence family differ by only a few words, so only the best match labels a passage.
TEMPLATE_SCHEMA = struct_of(label=STRING, family=STRING, text=STRING)

# GNU licence names and their shared notice templates.
_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_NOTICES = (
    "licensed under the {}",
    "under the terms of the {}",
    "is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation",
    "You should have received a copy of the {} along with this",
)

# Creative Commons licence names and their shared notice templates.
_CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICES = (
    "licensed under {short} 4.0",
    "licensed under a Creative Commons {long} 4.0 International License",
)

# Remaining labels, mapped to excerpts from the licence text or its standard notice.
_OTHER_NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ),
    "mit": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "bsd": (
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License",
    ),
    "boost": ("Distributed under the Boost Software License, Version 1.0.",),
    "gfdl": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "cc0": (
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "all-rights-reserved": ("All rights reserved",),
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in licence templates as a DataFrame with ``TEMPLATE_SCHEMA``."""
    rows = [
        (label, label, text)
        for label, texts in _OTHER_NOTICES.items()
        for text in texts
    ]
    for label, name in _GNU_NAMES.items():
        rows += [(label, "gnu", text.format(name)) for text in _GNU_NOTICES]
    for label, name in _CREATIVE_COMMONS_NAMES.items():
        rows += [
            (label, "cc", text.format(short=label, long=name))
            for text in _CREATIVE_COMMONS_NOTICES
        ]
    return create_local_df(spark, rows, TEMPLATE_SCHEMA)
