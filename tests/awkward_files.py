"""Synthetic landed files and web pages covering realistic edge cases and malformed input."""

_SURVEY_FILES = [
    'a "note\nsomething,a,b,c,d,message\n\nx,1,1,1,1,x\none,1,-2,3.50,4,hello\n',
    "note\r\nheader\r\n\r\n\r\ntwo,NA,N/A,NaN,null,foo\r\nfoo,1\r\n\r\nTwo, 1,1.0,.5,+1, two \r\n",
    '\n\n\n\n"a,b","1","",1e3,1234567890123456789,"say ""hi"" | bye"\n,,,,,,\n,,,,,\n1,2,3,4,5,6,7',
    '\n\n\n\n#x,1,2,3,4,back\\slash\\\n \n"NULL",1,2,3,4,a\rb\nx"y,1,2,3,4,""""\n\U0001f600,１',
]
_LEDGER_FILES = [
    'key1;key2;amount;message\nw;b;-31.85;"two\nlines; ""quotes"""\n\n;;;\nshort;row\nw;b;1;x;y',
    '\n\nmessage;extra;amount\n"ends in \\";1;1,5\n padded ;;007\n"";"";""\n5" nail;a"b;2.\n',
    "key1;key2\n",
    'key2\n"' + 'long ""text""\n' * 5_000 + '"\n',
]
_MOVIE_FILES = [
    "2::Title: Part II (2001)::Drama|Comedy|Drama\r\n3::No genres::\r\n\r\nx::Bad id::Drama\n",
    "4:::Colon::|drama| Drama||Sci.Fi\n5::Too::many::fields\n6::Few\n2::::Comedy|Épopée",
    "1234567890123456789::Long id::Western\n007::Zeros::Heist\r",
]
_BANK_FILES = [
    "<p>No table</p>",
    "<table></table><table><tr><th>Closing Date<tr><td>May 1, 1999</table>",
    "<!-- <table><tr><td>old</table> --><script>'<table><td>0'</script><TABLE title='a>b'>"
    "<thead><TR><TH>Bank Name<th> Closing&nbsp;\n<b>Date</b> <th>Closing Date</thead><tbody>"
    "<tr><td>A &amp; B<td>MARCH 7, 2011<td>May 1, 1998<tr><td></td>stray<td>February 30, 2011"
    "<tr><td>Short<tr><tr><td>C<td>Mar 7, 2011<tr><td colspan=2>D<td>may 07, 2012</TABLE>"
    "<table><tr><th>Closing Date<tr><td>May 1, 1997",
]
_TRANSIT_FILES = [
    '<?xml version="1.0" encoding="ISO-8859-1"?><R><INDICATOR><PARENT_SEQ>1</PARENT_SEQ>'
    "<OPERATOR_NAME>\n É &amp; B\u00a0</OPERATOR_NAME><OPERATOR_NAME>second</OPERATOR_NAME>"
    "<REPORT_YEAR> 2020 </REPORT_YEAR><REPORT_MONTH>1.5</REPORT_MONTH><GOAL>1,204.5</GOAL>"
    "<ACHIEVED>-3.25</ACHIEVED><NOTE_TEXT><![CDATA[<b> & ]]></NOTE_TEXT></INDICATOR>"
    "<INDICATOR/><OTHER><INDICATOR/></OTHER><INDICATOR><GOAL/><GOAL>1</GOAL></INDICATOR></R>",
    "<R><INDICATOR><GOAL>1</GOAL></INDICATOR><INDICATOR>",
    "<R><INDICATOR/></R> trailing",
]
_ISSUE_FILES = [
    '\n[{"title": "a \\"b\\" \\ud83d\\udc1b", "number": 1,\n "labels": [{"name": "x"}, {}]},'
    ' {"labels": [], "state": "", "user": {"number": 2}}, {"labels": null}, {}] \n',
    "[]",
    "null",
    '{"number": 1}',
    '[{"number": 1}, 2]',
    '[{"number": 1}, null]',
    '[{"number": 1}, ""]',
    '[{"number": 1}, []]',
    '[{"number": 1}',
    '[{"number": 1}] trailing',
    '[{"number": 1}], "more": 2',
    '[{"number": 1}]}',
    "[{'number': 1}]",
]
_PEOPLE_FILES = [
    '{"siblings": [{"pets": ["a", "a"], "age": 3, "name": "\\u00e9"}, {"pets": []}, {}],\n'
    ' "places_lived": [], "pet": null, "name": "Ro"}',
    '{"name": "Lu", "siblings": null}',
    '{"siblings": [{"name": "x"}]}{}',
    '{"siblings": [{"name": "x"}]}, "more": 2',
    '[{"siblings": [{"name": "x"}]}]',
    '{"siblings": [{"name": "x"}',
]
_CREDIT_FILES = [
    b",custid,status,age,savings,remark\r\n"
    + '0,1,0,30,1.5,"甲,""乙"""\r\n1,2,,NA,2,null\r\n'.encode("gbk"),
    b",savings,remark,status,custid\n0,3.5,broken \xff,1,3\n1,short\n2,4,again,1,1\n3,5,no id,0,\n",
]

_FEEDS = {
    "survey": _SURVEY_FILES,
    "ledger": _LEDGER_FILES,
    "movies": _MOVIE_FILES,
    "banks": _BANK_FILES,
    "transit": _TRANSIT_FILES,
    "issues": _ISSUE_FILES,
    "people": _PEOPLE_FILES,
    "credit": _CREDIT_FILES,
}
# Each feed also includes a duplicate file, an empty file and a null body.
FILES = [
    (feed, body)
    for feed, bodies in _FEEDS.items()
    for body in (*bodies, bodies[0], bodies[0][:0], None)
]

PAGES = [
    None,
    "",
    "<!-- <a href=c>c</a> --><style><a href=s></style><script>'<a href=j>'</script><![odd]>"
    "<A title='>' HREF='/x?a=1&amp;b=2'> One&nbsp;\n<b>link</b> </A><a name=top>anchor</a>"
    '<a href=/bare/>unclosed<a href="">empty<script>x</script><a>end</a><abbr href=no>no</abbr>'
    '<a href="/bare/"></a><a href="last">to the end',
]
