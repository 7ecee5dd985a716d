"""Find texts that are a known licence, by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, title, copyright lines, the
holder's name and spelling.  The canonical form has none of these, so whole texts are compared
by one hash join.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
#: Words that licence texts use for each other.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "authorised": "authorized", "favour": "favor", "noninfringment": "noninfringement",
    "whilst": "while", "analogue": "analog", "acknowledgement": "acknowledgment", "https": "http",
}

_KIND = r"(?:new|modified|revised|simplified|original|or|\d clause)"
_TITLE = (r"(?:(?:mit|isc|expat|x11|zlib(?: libpng)?|(?:%s )*bsd(?: %s)*) license(?: (?:mit|isc|expat|x11|zlib|bsd|%s)\b)*"
          r"|apache license version 2 0 january 2004(?: http www apache org licenses)?|mozilla public license version \d \d"
          r"|gnu (?:lesser |library |affero )?general public license version \d(?: \d)? (?:\d+ )?[a-z]+ \d{4})" % (_KIND, _KIND, _KIND))
_NOTICE = r"(?:(?:copyright|c) )+(?:\d{4}|yyyy|year)\b"
#: How a licence goes on after its copyright notices.
_BODY = (r"(?:permission (?:is hereby|to use)|redistribution and use|licensed under|everyone is permitted|this (?:program|library|software) is"
         r"|(?:the )*%s|%s)" % (_TITLE, _NOTICE))
#: A notice without a year counts only at the start of a text.
_HOLDER = r"^ copyright(?: \w+){1,30}?(?= (?:permission (?:is hereby|to use)|redistribution and use|(?:the )*%s))" % _TITLE
#: What copies of one text do not share, in canonical words, and what stands for it.  The first entry is
#: a word that the pattern needs: it is looked for first, since most texts are no licence.
VARIABLE = [(needs, re.compile(pattern), kept) for needs, pattern, kept in (
    ("c", r"(?:^| )%s(?: \w+){0,30}?(?= %s)" % (_NOTICE, _BODY), ""),
    ("copyright", _HOLDER, ""),
    ("license", r"^(?: (?:the|license))* %s(?= )" % _TITLE, ""),
    ("copyright", _HOLDER, ""),
    ("distribute", r"modify and or distribute", "modify and distribute"),
    ("disclaim", r"as is and (?:\w+ ){1,20}?disclaims? all", "as is and the holder disclaims all"),
    ("redistributions", r"\b(?:\d|[a-do]|i{1,3}) (?=redistributions (?:of source|in binary)|neither the name)", ""),
    ("neither", r"neither the names? of (?:\w+ ){1,20}?nor the names? of (?:\w+ ){0,6}?contributors", "neither the holder nor contributors"),
    ("provided", r"software is provided by (?:\w+ ){1,20}?as is", "software is provided as is"),
    ("liable", r"in no event shall (?:\w+ ){1,20}?be liable", "in no event shall the holder be liable"),
    ("usa", r"(?:59 temple place|51 franklin st(?:reet)?|675 mass ave) (?:\w+ ){1,6}?\d{5}(?: \d{4})? usa ?", ""))]

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED
OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Licence texts and usual one-line notices, by SPDX identifier.  Long texts stand there as their
#: digests, one for each form in use: with and without the appendix on how to apply them.
KNOWN: dict[str, tuple[str | bytes, ...]] = {
    "MIT": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
        "Released under the MIT License.", "Licensed under the MIT License."),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",),
    "Zlib": (
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.""",),
    "BSD-2-Clause": (BSD + DISCLAIMER, "Released under the BSD 2-Clause License.", "Licensed under the BSD 2-Clause License."),
    "BSD-3-Clause": (
        BSD + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
""" + DISCLAIMER, "Released under the BSD 3-Clause License.", "Licensed under the BSD 3-Clause License."),
    "GPL-2.0-only": (
        bytes.fromhex("426b70669a7142f264c01313c0377813"), bytes.fromhex("d9127f35f65f43f10ba134837049fbad"),
        bytes.fromhex("92ddb34cfe5c5c345171ccbb162cf505")),
    "LGPL-2.1-only": (
        bytes.fromhex("121062f67dd3c0df744613abe779f579"), bytes.fromhex("69ef49b68df2658610067a1c67ec6f7b"),
        bytes.fromhex("8247c3a0c6f38e11b249d7b3c5027fd6")),
    "LGPL-3.0-only": (bytes.fromhex("5300abb924e1c0e6ce64fd96dae7411d"),),
    "MPL-2.0": (bytes.fromhex("6d44b978c3933fa4c1fe334794616455"),),
    "MPL-1.1": (bytes.fromhex("679af236aafb8c01340077a54b126e05"),),
    "CC0-1.0": (bytes.fromhex("e34fce134283cd134965e9d80125c331"),),
    "Apache-2.0": (
        bytes.fromhex("3b35cd411b31c344eb1340ad1ce5cb34"), bytes.fromhex("d9650e06efdc49cbdd19d326e9864f37"),
        bytes.fromhex("460263cd3aae3ae4cf5d9ac4b3347fe9"),
        "Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0."),
    "GPL-3.0-only": (
        bytes.fromhex("75e8d13c85ae4482d7fa905f407184ce"), bytes.fromhex("1b4ea0b8e3b271ef3da4ebf2c827c016"),
        bytes.fromhex("24685697ada3c47f226500aee4d39f0c"), bytes.fromhex("c27e8a69767e0d724bfbf86432c54034"),
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."),
}


def canonical(text: str) -> str:
    """Lower-case words without punctuation, variant spellings, titles, copyright notices and holders' names.

    Only the words count, so a text may be wrapped in any way.
    """
    form = " " + " ".join(SPELLINGS.get(w, w) for w in WORD.findall(text.replace("©", " c ").lower()))
    for needs, pattern, kept in VARIABLE:
        if needs in form:
            form = pattern.sub(kept, form)
    return form.strip()


def digest(text: str | None) -> bytes | None:
    """Digest of a text's canonical form; None if that is empty."""
    form = canonical(text or "")
    return hashlib.blake2b(form.encode(), digest_size=16).digest() if form else None


def digests(texts: Column) -> Column:
    """Digests of an array column of texts."""
    return F.arrow_udf(lambda rows: pa.array([[digest(t) for t in r.as_py() or ()] for r in rows], pa.list_(pa.binary())),
                       "array<binary>")(texts)


def scan(docs: DataFrame, known: Mapping[str, tuple[str | bytes, ...]] = KNOWN) -> DataFrame:
    """Licences of whole documents and of their lines: ``doc_id``, ``line`` and ``license``.

    Every document gives a row with ``line`` 0 for its entire text, with a NULL ``license`` if that
    is no known one.  Each line that is a licence notice of its own adds a row with its number,
    from 1.  NULL and empty texts have no licence.  ``known`` gives texts, or their digests, by name.
    """
    table = docs.sparkSession.createDataFrame(
        [(bytearray(t if isinstance(t, bytes) else digest(t)), name) for name, texts in known.items() for t in texts], "digest binary, license string")
    text = F.coalesce("text", F.lit(""))
    parts = docs.select("doc_id", F.posexplode(digests(F.concat(F.array(text), F.split(text, "\n")))).alias("line", "digest"))
    # The known licences are a fixed list of a few texts.
    return (parts.join(F.broadcast(table.dropDuplicates(["digest"])), "digest", "left")
            .where("line = 0 or license is not null").select("doc_id", "line", "license"))
