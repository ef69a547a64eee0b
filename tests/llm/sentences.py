"""Handwritten test sentences with PII annotated as ``{kind|value}``. All data is fictional."""

ANNOTATED_SENTENCES = """
Please send the signed form to {email|maria.keller@example.org} before Friday.
You can reach our treasurer at {email|tom (at) example.net} if the link fails.
My address is {email|jane at example dot com}, spelled out to fool the robots.
Questions go to {email|help [at] example [dot] org} and are answered within a day.
Write to {email|p.ortiz[at]example.edu} for a reprint.
She signed off as {email|lena dot braun at example dot de} and never wrote again.
The front desk answers on {phone|(415) 555-0132} until six.
Call me on {phone|202-555-0178} when you land.
Our London office is {phone|020 7946 0321}, and Paris is {phone|01 99 00 12 34}.
Mobile: {phone|07700 900461}
Tel. {phone|+49 30 5550 1234}
For bookings dial {phone|1-800-555-0110} or drop by.
If nobody answers, phone {phone|3125550144} instead.
He scribbled {phone|617.555.0165} on a napkin.
Fax {phone|555-0187} with the cover sheet first.
The night nurse is on {phone|303 555 0191} this week.
Her number is {phone|5035550129}, I think.
The attack came from {ip|203.0.113.45} shortly after noon.
Block {ip|198[.]51[.]100[.]7} at the firewall.
The new server listens on {ip|2001:db8::8a2e:370} only.
Its full address is {ip|2001:0db8:85a3:0000:0000:8a2e:0370:7334} for now.
I paid with {card|4012 8888 8888 1882}, which has one wrong digit.
Card: {card|5105-1051-0510-5101}, expires next May.
The Amex {card|3782 822463 10006} was declined twice.
Someone posted {card|6011000990139425} in the chat by mistake.
The train leaves at 6:45 on the dot every morning.
Stare at the dot in the middle for thirty seconds.
He made his fortune at the dot com peak and lost it a year later.
We met at noon and looked at a dot matrix printer.
Install it with npm i lodash@next or pin typescript@5.4.2 instead.
The workflow uses actions/checkout@v4 and runs on every push.
Multiply the matrices with weights @ inputs, then add the bias.
Follow @citylibrary for opening hours.
The summer games of 1996 2000 2004 2008 are all on tape.
Windows 10.0.19045.3803 fixed the printer bug.
Edge 119.0.2151.97 is the oldest browser that we support.
Your order 7702154398 ships on 2024-03-18.
Invoice 4400123456789012 is still unpaid.
Quote ticket #8812340077 when you write back.
The population grew from 1,204,330 to 1,377,902 between 2001 and 2011.
The plant made 12 450 000 bottles last year.
See pages 112-118 and table 3.2 for the figures.
The book's ISBN 978-0-30-640615-7 is printed on the back.
The log shows 1700000000 seconds since the epoch.
Commit 9fceb02d0ae598e95dc970b74767f19372d61af8 broke the build.
The winning numbers were 4 8 15 16 23 42.
The summit lies at 46.5586 north, 7.8353 east.
Call 911 in an emergency.
Rooms 101 102 103 and 104 are being painted.
More recipes can be found at example.com every Sunday.
""".strip().splitlines()
